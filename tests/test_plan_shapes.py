"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark import configure
from clickspark.analytics.identity import stitch_anonymous
from clickspark.analytics.sessions import sessionize
from clickspark.operators import ingest
from clickspark.operators.enrich import enrich
from clickspark.operators.messages import encode_events, rewrite_values
from clickspark.operators.rows import join_totals
from clickspark.plans import named_queries
from clickspark.schemas import ENRICHED_EVENT
from clickspark.sources.captures import read_events, read_table
from clickspark.workspace import materialize
from tests.support import CATALOG, get_physical_plan

QUERIES = named_queries()


@pytest.fixture(scope="module")
def capture(data_root):
    return f"{data_root}/sf0.001"


def get_max_codegen_method_size(df, capsys) -> int:
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_ingestion_fits_jit_limit_without_shuffles_or_python_udfs(
    spark, capture, capsys
):
    requests_df = read_table(spark, capture, "collect_requests")
    for result_df in (
        ingest.validate_requests(requests_df, CATALOG[1]),
        ingest.valid_events(requests_df, CATALOG[1]),
    ):
        plan = get_physical_plan(result_df)
        assert "Exchange" not in plan and "Python" not in plan
        # Two of the three parsers are fallbacks that run only when the first rejects the body.
        assert plan.count("parseJson") == 3 and "from_json" not in plan
        assert get_max_codegen_method_size(result_df, capsys) < 8000


def test_encoding_fits_jit_limit_without_python_udfs(spark, capture, capsys):
    encoded_df = encode_events(read_events(spark, capture), CATALOG[2])
    assert "Python" not in get_physical_plan(encoded_df)
    assert get_max_codegen_method_size(encoded_df, capsys) < 8000


def test_enrichment_decodes_once_and_never_shuffles(spark, capture):
    enriched_df = enrich(
        read_table(spark, capture, "raw_messages"), CATALOG.versions(1), CATALOG[2]
    )
    plan = get_physical_plan(
        rewrite_values(enriched_df.filter("error IS NULL"), CATALOG[2])
    )
    assert "Exchange" not in plan
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]


def test_daily_unique_users_uses_column_pruning_and_predicate_pushdown(
    spark, capture, capsys
):
    QUERIES["daily_unique_users"](spark, capture).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<event:struct<customer_id:bigint,timestamp:string>>" in plan
    )
    assert "PushedFilters: [IsNotNull(event.customer_id)]" in plan


@pytest.mark.parametrize(
    "name",
    [
        "rolling_active_users",
        "retention_cohorts",
        "sessionize_events",
        "conversion_funnel",
        "product_engagement",
    ],
)
def test_reports_prune_long_text_columns_and_parse_timestamps_once_per_scan(
    spark, capture, capsys, name
):
    result_df = QUERIES[name](spark, capture)
    result_df.explain("formatted")
    scans = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    assert scans and not any(
        re.search("page|user_agent|referrer|query", scan) for scan in scans
    )
    assert get_physical_plan(result_df).count("RLIKE") <= len(scans)


@pytest.mark.parametrize(
    "name",
    ["stitch_anonymous_events", "order_baskets", "burst_ips", "topic_offset_gaps"],
)
def test_row_level_windows_are_partitioned_by_slice(spark, capture, name):
    topmost_window = re.search(
        r"Window \[.*", get_physical_plan(QUERIES[name](spark, capture))
    )
    assert "slice#" in topmost_window.group()


def test_top_k_applies_partial_limit_before_shuffle(spark, capture):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES["top_pages_daily"](spark, capture)),
    )


@pytest.fixture
def session(spark):
    """Return a session that plans small tables like large ones: no auto-broadcast and low AQE skew thresholds."""
    skew_session = configure(spark.newSession())
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return skew_session


@pytest.mark.parametrize(
    ("join", "split"), [(join_totals, True), (DataFrame.join, False)]
)
def test_join_totals_splits_skewed_partition_unlike_plain_join(session, join, split):
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 100 = 0, id, 0) AS key"
    )
    totals_df = skewed_df.groupBy("key").agg(F.count("*").alias("total"))
    result_df = join(skewed_df, totals_df, ["key"]).agg(
        F.max(F.col("id") + F.col("total"))
    )
    assert result_df.collect()[0][0] == 99_999 + 99_001
    assert ("skew=true" in get_physical_plan(result_df)) == split


@pytest.mark.parametrize("report", [sessionize, stitch_anonymous])
def test_heavily_duplicated_event_uses_skew_join(session, report):
    event_expr = "struct('' AS ip, '' AS user_agent, nullif(id % 2, 0) AS customer_id, '2024-12-30' AS timestamp) AS event"
    duplicates_df = (
        session.range(200_000, numPartitions=8)
        .selectExpr("1L AS id", event_expr)
        .to(ENRICHED_EVENT.spark_type)
    )
    labelled_df = report(materialize(duplicates_df))
    result_df = labelled_df.groupBy(labelled_df.columns).count()
    assert [row["count"] for row in result_df.collect()] == [100_000]
    assert "skew=true" in get_physical_plan(result_df)
