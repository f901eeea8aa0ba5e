"""Probabilistic entity resolution across payroll and employee master records.

Rows with the same id form one *identity*, and each row without an id is its own identity. Two
identities are linked if their match probability under the Fellegi-Sunter (1969) model reaches a
threshold. The prior odds come from the fraction of identity pairs that are the same person. Each
agreeing field multiplies the odds by its reliability (m-probability) divided by the value's
frequency, so rare names carry more weight than common ones. Every other field multiplies them by
one minus its reliability. All parameters are estimated from the data.

Candidate pairs are never generated. A pair's odds depend only on the values it agrees on, so each
identity independently emits match keys: the subsets of its values that would reach the threshold.
Identities that share a match key are linked. This finds every pair above the threshold, with no
recall lost to blocking rules, and scales linearly with the number of rows.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    ltrim,
    nullif,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.functions.dates import parse_date
from starmart.functions.payroll import person_id
from starmart.functions.predicates import all_not_null
from starmart.functions.text import normalize_text
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.graphs import connected_components, build_edges_by_shared_key
from starmart.operators.joins import lookup, sparse_lookup
from starmart.operators.near_text import match_within_one_edit
from starmart.operators.skew import repartition_and_aggregate
from starmart.scratch import materialize
from starmart.sources.raw import read_raw

logger = logging.getLogger(__name__)

IDENTITY_ATTRIBUTES = ("last_name", "first_name", "start_date", "agency_id")
# "digits" is the id without leading zeros, which are sometimes lost upstream.
MATCH_FIELDS = (*IDENTITY_ATTRIBUTES, "digits")


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter model parameters estimated from the data."""

    identities: int
    # Fraction of all identity pairs that are the same person.
    prior: float
    # Per-field m-probability: the probability that two records of the same person agree on the field.
    reliability: dict[str, float]


@job
def resolve_people_probabilistic(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Assign the most likely ``person_id`` to every payroll and employee master record.

    ``person_id`` is the person's smallest employee id, or a synthetic row key if they have none.
    ``identities`` counts the ids and id-less rows in the cluster, and ``link_probability`` is the highest
    probability among the links of the row's identity, or null if it has no links.
    """
    records_df = _collect_identity_records(
        read_raw(spark, data_dir, "payroll"),
        read_raw(spark, data_dir, "employee_master"),
    )
    profiles_df = materialize(
        _canonicalize_names(materialize(_build_profiles(records_df)))
    )
    model, with_frequencies_df = run_concurrently(
        spark,
        lambda: fit_match_model(profiles_df),
        lambda: _with_value_frequencies(profiles_df),
    )
    logger.info("Learned %s.", model)

    match_keys_df = materialize(
        _build_match_keys(with_frequencies_df, model, threshold)
    )
    edges_df = materialize(
        build_edges_by_shared_key(match_keys_df, "identity", ["values"])
    )
    endpoints_df = edges_df.select(
        explode(array("source", "target")).alias("node"), "probability"
    )
    max_probability_df = endpoints_df.groupBy("node").agg(
        F.max("probability").alias("link_probability")
    )
    components_df = materialize(
        connected_components(edges_df)
        .join(max_probability_df, "node")
        .withColumnRenamed("node", "identity")
    )
    record_keys_df = records_df.select(
        "source_table", "source_id", "employee_id", "identity"
    )
    return sparse_lookup(record_keys_df, components_df, ["identity"]).select(
        "source_table",
        "source_id",
        "employee_id",
        coalesce("component", "identity").alias("person_id"),
        coalesce("size", lit(1)).alias("identities"),
        "link_probability",
    )


def fit_match_model(profiles_df: DataFrame) -> MatchModel:
    """Fit the model without labels, using two kinds of high-confidence matches.

    Pay records with the same id give each attribute's agreement rate. Identities that agree on all attributes
    give the number of duplicate identities, and how often their ids differ only by leading zeros.
    """

    def compute_agreement_rates(payroll_profiles_df: DataFrame) -> DataFrame:
        values_df = _unpivot_fields(payroll_profiles_df, IDENTITY_ATTRIBUTES)
        value_counts_df = values_df.groupBy("identity", "field", "value").agg(
            F.sum("records").cast("double").alias("n")
        )
        n = col("n")
        # Weight each id equally, so that ids with many records do not dominate the estimate.
        agreeing_pairs = F.sum(when(isnotnull("value"), n * (n - 1)).otherwise(0))
        agreement_rate = try_divide(agreeing_pairs, F.sum(n) * (F.sum(n) - 1))
        return value_counts_df.groupBy("identity", "field").agg(
            agreement_rate.alias("share")
        )

    def estimate_reliability() -> dict[str, float]:
        rates_df = repartition_and_aggregate(
            profiles_df.filter(col("records") > 0),
            ["identity"],
            compute_agreement_rates,
        )
        totals = (
            rates_df.groupBy("field")
            .agg(zeroifnull(F.sum("share")), count("share"))
            .collect()
        )
        return dict.fromkeys(IDENTITY_ATTRIBUTES, 0.5) | {
            field: _laplace_smooth(rate_sum, id_count)
            for field, rate_sum, id_count in totals
        }

    def aggregate_alias_groups(complete_profiles_df: DataFrame) -> DataFrame:
        identity_counts_df = (
            complete_profiles_df.select("identity", *MATCH_FIELDS)
            .distinct()
            .groupBy(*MATCH_FIELDS)
            .agg(count("*").alias("n"))
        )
        return identity_counts_df.groupBy(*IDENTITY_ATTRIBUTES).agg(
            (F.sum("n") - 1).alias("aliases"),
            F.sum(when(isnotnull("digits"), col("n") - 1)).alias("by_zeros"),
        )

    def count_aliases() -> tuple[int, int]:
        groups_df = repartition_and_aggregate(
            profiles_df.filter(all_not_null(*IDENTITY_ATTRIBUTES)),
            IDENTITY_ATTRIBUTES,
            aggregate_alias_groups,
        )
        return tuple(
            groups_df.agg(
                zeroifnull(F.sum("aliases")), zeroifnull(F.sum("by_zeros"))
            ).first()
        )

    reliability, (alias_count, leading_zero_alias_count), identity_count = (
        run_concurrently(
            profiles_df.sparkSession,
            estimate_reliability,
            count_aliases,
            profiles_df.select("identity").distinct().count,
        )
    )
    pair_count = math.comb(identity_count, 2)
    prior = _laplace_smooth(min(alias_count, pair_count), pair_count)
    return MatchModel(
        identity_count,
        prior,
        reliability
        | {"digits": _laplace_smooth(leading_zero_alias_count, alias_count)},
    )


def _laplace_smooth(successes: float, trials: float) -> float:
    """Estimate a proportion with Laplace smoothing, so that it is never exactly 0 or 1."""
    return (successes + 1) / (trials + 2)


def _unpivot_fields(profiles_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot profiles into ``field`` and ``value`` columns. Spark's ``unpivot`` would lead to another shuffle."""
    field_structs = (
        struct(lit(field).alias("field"), col(field).alias("value")) for field in fields
    )
    return profiles_df.select("identity", "records", inline(array(*field_structs)))


def _collect_identity_records(payroll_df: DataFrame, master_df: DataFrame) -> DataFrame:
    records_df = union_by_name(
        df.withColumns(
            {
                "source_table": lit(table_name),
                "source_id": col(id_col),
                "employee_id": person_id(),
            }
        )
        for table_name, df, id_col in (
            ("payroll", payroll_df, "record_id"),
            ("employee_master", master_df, "row_id"),
        )
    )
    # The tilde sorts after digits and letters, so a real employee id takes precedence as the person_id.
    synthetic_id = concat(lit("~"), "source_table", lit(":"), "source_id")
    return records_df.withColumn("identity", coalesce("employee_id", synthetic_id))


def _build_profiles(records_df: DataFrame) -> DataFrame:
    """Return each identity's observed field value combinations as strings, with a count of pay ``records``."""
    grouped = records_df.groupBy(
        "identity",
        "employee_id",
        "last_name",
        "first_name",
        "agency_start_date",
        "agency_id",
    )
    return grouped.agg(
        count("record_id").alias("records"), count("*").alias("mentions")
    ).select(
        "identity",
        "records",
        "mentions",
        *(
            nullif(normalize_text(col_name), lit("")).alias(col_name)
            for col_name in ("last_name", "first_name")
        ),
        parse_date("agency_start_date").cast("string").alias("start_date"),
        col("agency_id").cast("string"),
        ltrim("employee_id", lit("0")).alias("digits"),
    )


def _canonicalize_names(profiles_df: DataFrame) -> DataFrame:
    """Replace each full name with the most frequent spelling within an edit distance of 1."""
    # Normalized names contain no tabs, so a tab is a safe delimiter.
    with_full_name_df = profiles_df.withColumn(
        "written", concat("last_name", lit("\t"), "first_name")
    )
    name_counts_df = materialize(
        with_full_name_df.filter(isnotnull("written"))
        .groupBy("written")
        .agg(F.sum("mentions").alias("uses"))
    )
    candidate = struct(col("usual_uses").alias("uses"), col("usual").alias("written"))
    corrections_df = (
        match_within_one_edit(
            name_counts_df, name_counts_df.toDF("usual", "usual_uses")
        )
        .filter(candidate > struct("uses", "written"))
        .groupBy("written")
        .agg(F.max(candidate)["written"].alias("usual"))
    )
    name_parts = split("usual", "\t")
    corrected_df = sparse_lookup(
        with_full_name_df, materialize(corrections_df), ["written"]
    ).withColumns(
        {
            col_name: coalesce(get(name_parts, index), col_name)
            for index, col_name in enumerate(("last_name", "first_name"))
        }
    )
    return corrected_df.groupBy("identity", *MATCH_FIELDS).agg(
        F.sum("records").alias("records")
    )


def _with_value_frequencies(profiles_df: DataFrame) -> DataFrame:
    """Add ``<field>_holders`` columns with the number of identities that share each of the profile's values."""

    def get_distinct_values(df: DataFrame) -> DataFrame:
        return (
            _unpivot_fields(df, MATCH_FIELDS)
            .filter(isnotnull("value"))
            .drop("records")
            .distinct()
        )

    values_df = repartition_and_aggregate(
        profiles_df, ["identity"], get_distinct_values
    )
    frequencies_df = values_df.groupBy("field", "value").agg(
        count("*").alias("holders")
    )
    # A value unique to one identity cannot produce a link, so it is treated as missing.
    shared_values_df = materialize(frequencies_df.filter(col("holders") > 1))
    # Materialize one lookup per field, so low-cardinality fields are broadcast regardless of the others' size.
    lookup_dfs = [
        shared_values_df.filter(col("field") == field)
        .drop("field")
        .toDF(field, f"{field}_holders")
        for field in MATCH_FIELDS
    ]
    joined_df = profiles_df
    for field, lookup_df in zip(
        MATCH_FIELDS,
        map_concurrently(profiles_df.sparkSession, lookup_dfs, materialize),
    ):
        joined_df = lookup(joined_df, lookup_df, [field], keys_as_in=profiles_df)
    return joined_df


def _build_match_keys(
    profiles_df: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Return each identity's subsets of ``values`` whose agreement alone gives ``probability >= threshold``."""
    # An agreement pattern is a bitmask with one bit per field, set if the field agrees.
    patterns_df = profiles_df.withColumn(
        "pattern", explode(lit(list(range(1, 2 ** len(MATCH_FIELDS)))))
    )
    field_agrees = {
        field: bit_get("pattern", lit(bit)) == 1
        for bit, field in enumerate(MATCH_FIELDS)
    }
    odds = lit(model.prior / (1 - model.prior))
    for field, reliability in model.reliability.items():
        likelihood_ratio = reliability * model.identities / col(f"{field}_holders")
        odds *= when(field_agrees[field], likelihood_ratio).otherwise(1 - reliability)
    match_key = struct(
        *(when(field_agrees[field], col(field)).alias(field) for field in MATCH_FIELDS)
    )
    scored_df = patterns_df.select(
        "identity", match_key.alias("values"), (1 - 1 / (1 + odds)).alias("probability")
    )
    return scored_df.filter(col("probability") >= threshold)
