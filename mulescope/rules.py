"""Bank-specific business rules for classifying transfers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LedgerRules:
    """Settings for the night, other-bank, unknown-channel and last-week flags."""

    night_from_hour: int = 22
    night_until_hour: int = 6
    other_bank_types: tuple[str, ...] = ("02", "2")
    unknown_channel: str = "UNK"
    late_days: int = 7

    @property
    def at_night(self) -> str:
        """SQL predicate that checks whether ``txn_hour`` falls within night hours."""
        return f"(txn_hour >= {self.night_from_hour} OR txn_hour < {self.night_until_hour})"


DEFAULT_RULES = LedgerRules()
