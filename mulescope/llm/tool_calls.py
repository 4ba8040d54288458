"""Chat formatting: link tool calls to their results, order and validate them, emit canonical JSON.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. For two roles the
text is a JSON object:

* ``tool_call``: ``id``, ``name``, ``arguments``, and ``depends_on``, the ids of the calls whose
  results it needs. The arguments may also be a JSON-encoded string.
* ``tool``: ``tool_call_id`` and ``content``.

Concurrent calls are often logged out of order. A call keeps its turn unless it depends on a call in
the same or a later turn, in which case it moves after that dependency. A result immediately follows
its call. Invalid messages are kept and annotated with ``errors``, malformed ones also keep their
raw text as ``content``, and unknown fields go to ``extra``. Only built-in Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.llm.call_order import CALL_KEY, resolve_call_positions
from mulescope.llm.json_schema import find_schema_violations
from mulescope.plans.ordering import row_numbers
from mulescope.plans.scratch import materialize, materialize_counted

CALL, RESULT = "tool_call", "tool"

_CALL_FIELDS = ["id", "name", "arguments", "depends_on"]
_RESULT_FIELDS = ["tool_call_id", "content"]
_FIELDS_TYPE = "map<string, variant>"
# Sort order within a call id: the call, its result, then any duplicates of either.
_ASKING, _ANSWER, _OTHER = range(3)
_MAX_TURN = 2**63 - 1


def format_conversations(
    turns: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    messages_per_record: int = 1000,
) -> DataFrame:
    """Return one row per conversation part: ``conv_id``, ``part``, ``json`` and message counts.

    ``tool_schemas`` maps each tool's name to the JSON Schema of its arguments. ``json`` is
    ``{"messages":[...]}`` with sorted keys at every depth and no whitespace. A conversation with
    more than ``messages_per_record`` messages is split into parts, numbered from 0. A part may
    exceed the limit by one message to keep a call and its result together.

    Possible call errors are ``malformed_call``, ``duplicate_id`` (all but an id's earliest call),
    ``unknown_tool``, ``no_result``, ``unknown_dependency``, ``dependency_cycle`` and one per schema
    violation. Possible result errors are ``malformed_result``, ``no_call`` and
    ``duplicate_result``. A message is malformed if it has no id, is a call whose ``depends_on`` is
    not a list, or is a result without ``content``.

    Identical rows are deduplicated. A null text becomes empty, a null role becomes ``unknown``, a
    null turn sorts last, and rows with a null ``conv_id`` form one conversation. Ties are broken by
    call id, then by JSON text. Empty input produces no rows, and other columns are ignored.
    """
    # Wrap the id in a struct to get a null-safe grouping and join key.
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    is_tool_row = F.col("role").isin(CALL, RESULT)
    tool_rows = materialize(_with_call_ids(rows.filter(is_tool_row)))
    # Spark can split a skewed call id when joining a materialized table, but not an aggregate.
    links = materialize(_link_calls_and_results(tool_rows))
    linked = tool_rows.join(links.hint("shuffle_hash"), CALL_KEY, "left")
    messages = _format_plain_messages(rows.filter(~is_tool_row)).unionByName(
        _format_tool_messages(linked, tool_schemas)
    )

    oversized = (
        rows.groupBy("conversation")
        .count()
        .filter(F.col("count") > messages_per_record)
    )
    return (
        _assign_parts(messages, oversized, messages_per_record)
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_set("message")).alias("messages"))
        .selectExpr(
            "conversation.conv_id",
            "part",
            """concat('{"messages":[', array_join(messages.json, ','), ']}') AS json""",
            "size(messages) AS n_messages",
            "size(array_remove(messages.is_call, false)) AS n_calls",
            "size(array_remove(messages.is_faulty, false)) AS n_faulty",
        )
    )


def _with_call_ids(rows: DataFrame) -> DataFrame:
    """Add ``call_id``, ``depends_on`` and ``stamp``, a sort key for finding an id's first row."""
    body = F.try_parse_json("text")
    call_id = F.when(
        F.col("role") == CALL, F.try_variant_get(body, "$.id", "string")
    ).otherwise(F.try_variant_get(body, "$.tool_call_id", "string"))
    dependencies = F.try_variant_get(body, "$.depends_on", "array<string>")
    return rows.withColumns(
        {
            "call_id": call_id,
            "depends_on": F.sort_array(F.array_distinct(F.array_compact(dependencies))),
            "stamp": F.struct("turn", F.xxhash64("text").alias("text_hash")),
        }
    )


def _link_calls_and_results(tool_rows: DataFrame) -> DataFrame:
    """Return each call id's first call and result, resolved position and dependency error flags."""
    is_call = F.col("role") == CALL
    calls = materialize(
        tool_rows.filter("call_id IS NOT NULL")
        .groupBy(*CALL_KEY)
        .agg(
            F.min(F.when(is_call, F.col("stamp"))).alias("first_call"),
            F.min(F.when(~is_call, F.col("stamp"))).alias("first_result"),
            F.min_by("depends_on", F.when(is_call, F.col("stamp"))).alias("depends_on"),
        )
        .filter("first_call IS NOT NULL")
    )
    dependencies = calls.select(*CALL_KEY, F.explode("depends_on").alias("needed"))
    positions = resolve_call_positions(
        calls.select(*CALL_KEY, "first_call.turn"), dependencies
    )
    dep_positions = positions.withColumnsRenamed(
        {"call_id": "needed", "place": "needed_place"}
    )
    dep_status = (
        dependencies.join(dep_positions, ["conversation", "needed"], "left")
        .groupBy(*CALL_KEY)
        .agg(
            F.max("needed_place").alias("last_need"),
            F.expr("any(needed_place IS NULL) AS lacks"),
        )
    )
    return (
        calls.join(positions, CALL_KEY)
        .join(dep_status, CALL_KEY, "left")
        .selectExpr(
            *CALL_KEY,
            "first_call",
            "first_result",
            "place.turn AS placed_turn",
            "place.depth",
            "lacks",
            "lacks IS NOT NULL AND (last_need.turn, last_need.depth) >= (place.turn, place.depth)"
            " AS in_cycle",
        )
    )


def _build_message(message_json: Column, **overrides: Column) -> Column:
    """Build a message struct with sort keys ahead of the JSON. Defaults suit a plain message."""
    fields = {
        "turn": F.col("turn"),
        "depth": F.lit(0),
        "call_id": F.lit(""),
        "step": F.lit(_OTHER),
        "logged_turn": F.col("turn"),
        "json": message_json,
        "is_call": F.lit(False),
        "is_faulty": F.lit(False),
    } | overrides
    return F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "message"
    )


def _build_sorted_struct(**fields: Column) -> Column:
    """Build a struct with fields sorted by name. Spark already sorts the keys inside variants."""
    return F.struct(*[fields[name].alias(name) for name in sorted(fields)])


def _format_plain_messages(rows: DataFrame) -> DataFrame:
    message_json = F.to_json(
        _build_sorted_struct(role=F.col("role"), content=F.col("text"))
    )
    return rows.select("conversation", _build_message(message_json))


def _format_tool_messages(
    linked: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    is_call = F.col("role") == CALL
    has_id = F.col("call_id").isNotNull()
    is_first_call = is_call & (F.col("stamp") == F.col("first_call"))
    is_first_result = ~is_call & (F.col("stamp") == F.col("first_result"))
    fields = F.col("fields")
    raw_args = fields["arguments"]
    args = F.coalesce(
        F.try_parse_json(raw_args.cast("string")), raw_args, F.parse_json(F.lit("{}"))
    )
    known_fields = F.when(is_call, F.lit(_CALL_FIELDS)).otherwise(F.lit(_RESULT_FIELDS))
    has_invalid_deps = (F.to_json(fields["depends_on"]) != "null") & F.col(
        "depends_on"
    ).isNull()
    has_invalid_fields = F.when(is_call, has_invalid_deps).otherwise(
        fields["content"].isNull()
    )
    parsed = linked.withColumn(
        "fields", F.try_parse_json("text").try_cast(_FIELDS_TYPE)
    ).select(
        "*",
        fields["name"].try_cast("string").alias("name"),
        args.alias("arguments"),
        F.map_filter(
            fields, lambda name, _: ~F.array_contains(known_fields, name)
        ).alias("extra"),
        F.coalesce(~has_id | has_invalid_fields, F.lit(False)).alias("is_malformed"),
    )

    schema_errors = F.array(F.lit("unknown_tool"))
    for name, schema in tool_schemas.items():
        violations = find_schema_violations(F.col("arguments"), schema)
        schema_errors = F.when(F.col("name") == name, violations).otherwise(
            schema_errors
        )
    call_errors = _build_error_array(
        duplicate_id=~is_first_call,
        no_result=F.col("first_result").isNull(),
        unknown_dependency=is_first_call & F.col("lacks"),
        dependency_cycle=is_first_call & F.col("in_cycle"),
    )
    result_errors = _build_error_array(
        no_call=F.col("first_call").isNull(),
        duplicate_result=F.col("stamp") != F.col("first_result"),
    )
    is_malformed = F.col("is_malformed")
    format_errors = _build_error_array(
        malformed_call=is_malformed & is_call, malformed_result=is_malformed & ~is_call
    )
    semantic_errors = F.when(is_call, F.concat(call_errors, schema_errors)).otherwise(
        result_errors
    )
    errors = F.when(has_id, F.concat(format_errors, semantic_errors)).otherwise(
        format_errors
    )

    has_errors = F.size("errors") > 0
    call = _build_sorted_struct(
        id=F.col("call_id"),
        name=F.col("name"),
        arguments=F.col("arguments"),
        depends_on=F.when(F.size("depends_on") > 0, F.col("depends_on")),
    )
    payload = _build_sorted_struct(
        role=F.when(is_call, "assistant").otherwise(RESULT),
        content=F.when(is_malformed, F.col("text").cast("variant")).when(
            ~is_call, fields.content
        ),
        tool_call=F.when(has_id & is_call, call),
        tool_call_id=F.when(~is_call, F.col("call_id")),
        extra=F.when(~is_malformed & (F.size("extra") > 0), F.col("extra")),
        errors=F.when(has_errors, F.col("errors")),
    )
    has_position = F.col("first_call").isNotNull() & (is_first_call | ~is_call)
    message = _build_message(
        F.to_json(payload),
        turn=F.when(has_position, F.col("placed_turn")).otherwise(F.col("turn")),
        depth=F.when(has_position, F.col("depth")).otherwise(0),
        call_id=F.coalesce("call_id", F.lit("")),
        step=F.when(is_first_call, _ASKING)
        .when(is_first_result, _ANSWER)
        .otherwise(_OTHER),
        is_call=is_call,
        is_faulty=has_errors,
    )
    return parsed.withColumn("errors", errors).select("conversation", message)


def _build_error_array(**errors: Column) -> Column:
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in errors.items()])
    )


def _assign_parts(
    messages: DataFrame, long_conversations: DataFrame, part_size: int
) -> DataFrame:
    """Add ``part``. Long conversations are numbered across range partitions, not in one task."""
    long_ids, n_long = materialize_counted(long_conversations.select("conversation"))
    if not n_long:
        return messages.withColumn("part", F.lit(0))
    unsplit_df = messages.join(long_ids, "conversation", "left_anti").withColumn(
        "part", F.lit(0)
    )
    messages_to_split = messages.join(long_ids, "conversation", "left_semi").distinct()
    numbered = row_numbers(messages_to_split, ["conversation", "message"], "number")
    offsets = numbered.groupBy("conversation").agg(F.min("number").alias("first"))
    # A result directly follows its call and uses its row number, so both end up in the same part.
    part = (
        f"int((number - first - int(message.step = {_ANSWER})) div {part_size}) AS part"
    )
    split_df = numbered.join(offsets, "conversation").selectExpr(
        "conversation", "message", part
    )
    return unsplit_df.unionByName(split_df)
