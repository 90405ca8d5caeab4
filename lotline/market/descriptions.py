"""Extract property attributes from listing descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.numbers import parse_plain_decimal
from lotline.tables import PROPERTY_TYPES

# A number before "m2" or "m²". Matching only from a number's first digit keeps the search linear in text length.
_STATED_AREA_PATTERN = r"(?<!\d)(\d++(?:[.,]\d++)?) ?m[2²]"


def check_stated_areas(raw: DataFrame, tolerance_percent: int = 10) -> DataFrame:
    """Compare the first area mentioned in each description with the declared area.

    The ``verdict`` is ``recovered`` if no valid area was declared, and otherwise ``agrees`` or ``conflicts``.
    Rows whose description mentions no area are dropped.
    """
    area_type = PROPERTY_TYPES["area"]
    declared_area = F.col("declared_area")
    stated_area = F.col("stated_area")
    area_text = F.translate(
        F.regexp_extract("description_fr", _STATED_AREA_PATTERN, 1), ",", "."
    )
    verdict = (
        F.when(declared_area.isNull() | (declared_area <= 0), "recovered")
        .when(
            100 * F.abs(declared_area - stated_area) <= tolerance_percent * stated_area,
            "agrees",
        )
        .otherwise("conflicts")
    )
    return (
        raw.filter(F.col("listing_id") > 0)
        # The explode blocks predicate pushdown, so the regex runs once per row instead of once per reference.
        .select(
            "listing_id",
            "change_date",
            "area",
            F.explode(F.array(area_text)).alias("mention"),
        )
        .withColumn("declared_area", parse_plain_decimal("area", area_type))
        .withColumn("stated_area", parse_plain_decimal("mention", area_type))
        .filter(stated_area > 0)
        .select(
            "listing_id",
            "change_date",
            declared_area,
            stated_area,
            verdict.alias("verdict"),
        )
    )
