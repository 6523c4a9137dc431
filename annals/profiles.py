"""The user-profile dimension of a review site and its storage schemas."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from annals.dimension import Dimension

VOTES = ("useful", "funny", "cool")
COMPLIMENTS = tuple(
    f"compliment_{kind}"
    for kind in "hot more profile cute list note plain cool funny writer photos".split()
)
ACTIVITY = ("review_count", *VOTES, "fans")
COUNTERS = (*ACTIVITY, *COMPLIMENTS)

TRACKED_17 = (*ACTIVITY, "average_stars", *COMPLIMENTS)
TRACKED_15 = tuple(
    c for c in TRACKED_17 if c not in ("compliment_note", "compliment_plain")
)


def profile_schema(*date_columns: str, stars: DataType = FloatType()) -> StructType:
    """Build a schema of the 21 profile columns followed by the given date columns."""
    column_types = {
        "user_id": StringType(),
        "name": StringType(),
        "review_count": IntegerType(),
        "member_since": DateType(),
        **dict.fromkeys((*VOTES, "fans"), IntegerType()),
        "elite": StringType(),
        "average_stars": stars,
        **dict.fromkeys(COMPLIMENTS, IntegerType()),
        **dict.fromkeys(date_columns, DateType()),
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Default schema, used by the catalog table.
PROFILES = Dimension(
    schema=profile_schema("eff_dt", "exp_dt", "proc_dt"),
    keys=("user_id",),
    tracked=TRACKED_17,
    stamp="proc_dt",
)

# ORC folder schema: the source fields as delivered, followed by the validity dates.
FOLDER_PROFILES = Dimension(
    schema=profile_schema("date", "eff_dt", "exp_dt", stars=DoubleType()),
    keys=("user_id",),
    tracked=TRACKED_15,
    stamp="date",
)
