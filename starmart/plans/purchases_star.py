"""A star schema for order lines, suppliers and parts that reuses the same build logic as payroll."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType

from starmart.jobs import job
from starmart.plans.star import (
    Aggregate,
    Dimension,
    Fact,
    Star,
    build_star,
    build_labelled_aggregate,
    publish_star,
    read_star,
)
from starmart.schemas import AMOUNT_TYPE, schema_of
from starmart.sources.stores import FolderStore, open_zone


def to_amount(name: str) -> Column:
    """Cast a float column to a two-place decimal, rounding half away from zero; null if non-numeric or on overflow."""
    return col(name).cast("string").try_cast(AMOUNT_TYPE)


PURCHASES_STAR = Star(
    records="lineitem",
    fact=Fact(
        "fact_lineitem",
        schema_of(
            l_suppkey=LongType(),
            l_partkey=LongType(),
            l_quantity=AMOUNT_TYPE,
            l_extendedprice=AMOUNT_TYPE,
        ),
    ),
    dimensions=(
        Dimension(
            "dim_supplier",
            schema_of(s_suppkey=LongType(), s_name=StringType()),
            "l_suppkey",
            "supplier",
        ),
        Dimension(
            "dim_part",
            schema_of(p_partkey=LongType(), p_name=StringType()),
            "l_partkey",
            "part",
        ),
    ),
    aggregate=Aggregate(
        "lineitem_aggregate",
        keys=("l_suppkey", "l_partkey"),
        sums={"l_quantity": "l_quantity", "l_extendedprice": "l_extendedprice"},
    ),
    cleaners={"l_quantity": to_amount, "l_extendedprice": to_amount},
)


@job
def build_star_other_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    star: Star = PURCHASES_STAR,
    transformed_dir: str | None = None
) -> DataFrame:
    """Publish the given star schema and return its labelled aggregate. Master tables must have unique keys."""
    zone = open_zone(spark, transformed_dir)
    publish_star(star, build_star(star, FolderStore(spark, data_dir)), zone)
    return build_labelled_aggregate(star, read_star(star, zone))
