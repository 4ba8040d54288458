"""End-to-end batch jobs that read an input directory and write to an output directory."""
