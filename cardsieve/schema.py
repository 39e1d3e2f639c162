"""Transaction fields and their mapping to table columns.

*Field* names match CSV headers and JSON payload keys (``V1``, ``DayOfWeek``) and are also used as
model feature names. Tables use lower-case column names (``v1``, ``day_of_week``).
"""

from collections.abc import Iterable

COMPONENTS = tuple(f"V{number}" for number in range(1, 29))
ENGINEERED_FEATURES = ("log_amt", "outlier_score", "DayOfWeek", "IsWeekend")
FIELDS = ("Time", *COMPONENTS, "Amount", "Class", *ENGINEERED_FEATURES)
PREDICTORS = (*COMPONENTS, *ENGINEERED_FEATURES)

ID_KEY = "transaction_id"
INDEX_HEADER = "Unnamed: 0"

_COLUMN_RENAMES = {
    "Time": "time_s",
    "Class": "is_fraud",
    "DayOfWeek": "day_of_week",
    "IsWeekend": "is_weekend",
}


def to_column_name(name: str) -> str:
    """Return the column name for a field, or for any other payload key that a model uses.

    Unlike Spark column names, payload keys are case-sensitive and may contain any character, so
    keys other than the known fields are hex-encoded.
    """
    if name in FIELDS:
        return _COLUMN_RENAMES.get(name, name.lower())
    return f"key_{name.encode().hex()}"


def to_column_names(names: Iterable[str]) -> list[str]:
    return [to_column_name(name) for name in names]


FIELD_COLUMNS = tuple(to_column_names(FIELDS))
PREDICTOR_COLUMNS = tuple(to_column_names(PREDICTORS))
FIELD_SCHEMA = ", ".join(
    f"{column} {'int' if column == 'is_fraud' else 'double'}"
    for column in FIELD_COLUMNS
)
MESSAGE_SCHEMA = "msg_id bigint, partition_id bigint, msg_offset bigint, sent_at timestamp_ntz, payload binary"
