"""Stored tables, end-to-end jobs, merges, text loaders and streaming restarts."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.plans import gold as G
from stratum.plans import jobs
from stratum.plans import pipelines as P
from stratum.plans import reports as R
from stratum.plans import silver as S
from stratum.plans.layers import Layers
from stratum.schemas import BRONZE, GOLD, RAW, SILVER, TEXT_DATES
from stratum.sources.delimited import load_csv, load_tsv
from stratum.sources.extracts import read_extract
from stratum.sources.storage import Warehouse, delete_where, retype_columns, update_where
from stratum.streaming.sales import compact_daily_totals, current_daily_totals, daily_sales_totals, ingest_sales
from tests.duck_sql import assert_matches, duck, rows


def fresh(spark) -> Warehouse:
    return Warehouse.for_session(spark)


def bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(rows(df, cols))


def test_versions_append_and_rewrites(spark):
    wh = fresh(spark)
    df = spark.createDataFrame([(1, "DE"), (2, "us"), (3, None), (4, "x" * 60)], "id int, c string")
    wh.full_refresh(df, "bronze", "t")
    assert wh.current_version("bronze", "t") == 1
    wh.append_rows(df.limit(1), "bronze", "t")
    assert wh.read("bronze", "t").count() == 5
    wh.full_refresh(df, "bronze", "t")  # a refresh supersedes earlier appends
    assert wh.read("bronze", "t").count() == 4
    out = update_where(
        wh, "bronze", "t",
        [("c", F.lit("Germany"), F.upper("c") == "DE"), ("c", F.lit("N/A"), F.col("c").isNull())],
    )
    assert sorted((r.id, r.c) for r in out.collect())[:3] == [(1, "Germany"), (2, "us"), (3, "N/A")]
    kept = delete_where(wh, "bronze", "t", F.col("id") == 2)
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]
    retyped = retype_columns(wh, "bronze", "t", {"c": ("string", 50)})
    assert max(len(r.c) for r in retyped.collect()) == 50
    assert retyped.schema["c"].metadata["declared_type"] == "varchar(50)"
    assert wh.current_version("bronze", "t") == 5


def test_warehouse_refresh_returns_the_fact_and_reruns_identically(spark, sf001):
    wh = fresh(spark)
    fact = P.warehouse_refresh(spark, sf001, wh)
    assert_matches(fact, duck(sf001), G.FACT_SALES_SQL)
    first = {
        (layer, t): bag(wh.read(layer, t), drop=("dwh_create_date",))
        for layer, ts in [("bronze", RAW), ("silver", RAW), ("gold", ("dim_customers", "dim_products"))]
        for t in ts
    }
    log = wh.read("log", "load_log")
    assert log.where("table_name = 'TOTAL_EXECUTION' AND status = 'INFO'").count() == 1
    assert log.where("status = 'SUCCESS'").count() == 6
    report = {r.check: r.passed for r in wh.read("reports", "gold_quality").collect()}
    assert report["customer_key_unique"] and report["product_key_unique"]
    # the reports over stored tables equal the reports computed from the extracts
    assert_matches(wh.read("reports", "silver_quality"), duck(sf001), R.SILVER_QUALITY_REPORT_SQL)
    assert_matches(wh.read("reports", "gold_quality"), duck(sf001), R.GOLD_QUALITY_REPORT_SQL)
    P.warehouse_refresh(spark, sf001, wh)
    second = {key: bag(wh.read(*key), drop=("dwh_create_date",)) for key in first}
    assert first == second
    assert spark.table("fact_sales").count() == fact.count()


def test_failed_stage_stops_and_keeps_earlier_tables(spark, sf001, tmp_path):
    wh = fresh(spark)
    P.load_bronze(spark, sf001, wh).collect()
    before = wh.read("bronze", "crm_sales_details").count()
    broken = str(tmp_path / "missing")
    with pytest.raises(Exception):
        P.warehouse_refresh(spark, broken, wh)
    assert wh.read("bronze", "crm_sales_details").count() == before
    # every extract is missing, so each of the six concurrent loads logs its failure
    failed = wh.read("log", "load_log").where("status = 'FAILED'")
    assert sorted(r.table_name for r in failed.collect()) == sorted(RAW)


def test_silver_stamps_one_time_per_run(spark, sf001):
    wh = fresh(spark)
    P.load_bronze(spark, sf001, wh).collect()
    P.load_silver(spark, wh).collect()
    stamps = set()
    for t in RAW:
        stamps |= {r[0] for r in wh.read("silver", t).select("dwh_create_date").distinct().collect()}
    assert len(stamps) == 1


def test_customer_merge_any_batch_order_and_replays(spark, odd):
    layers = Layers.from_extracts(spark, odd)
    bronze = layers.bronze("crm_cust_info").drop("cst_create_date_invalid")
    expected = bag(S.silver_customers(bronze), drop=("dwh_create_date",))
    h = F.abs(F.xxhash64(*bronze.columns)) % 3
    parts = [bronze.where(h == i) for i in range(3)]
    for order, compact in (([0, 1, 2], True), ([2, 0, 1, 0, 2], False)):
        wh = fresh(spark)
        out = P.customer_merge(spark, wh, [parts[i] for i in order], compact=compact)
        assert bag(out, drop=("dwh_create_date",)) == expected
    # compaction between batches, then replays of earlier batches
    wh = fresh(spark)
    P.customer_merge(spark, wh, [parts[1], parts[0]])
    out = P.customer_merge(spark, wh, [parts[2], parts[1]], compact=False)
    assert bag(out, drop=("dwh_create_date",)) == expected
    assert wh.read("silver", P.MERGE_STATE).count() > out.count()  # replays sit in the log until compacted


# Made-up customer rows for the loader tests: padding, CR inside values, quotes,
# tabs, no-break spaces, non-ASCII letters, empty text and NULLs.
ODD_CUSTOMERS = [
    (1, " CR0000000001 ", "Ann\r", 'O"Neil', "M", "F", "2020-01-01"),
    (2, "CR0000000002", "a\rb", "tab\there", " S", "", ""),
    (None, None, "Zoë", "Łukasz", None, "m ", "0000-00-00"),
    (4, "CR0000000004", "", "", " ", None, None),
    (4, "CR0000000004", "", "", " ", None, None),
]


def _write_comma_file(df, path):
    (
        df.write.option("header", True).option("escape", '"')
        .option("nullValue", "\\N").option("lineSep", "\n").option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).mode("overwrite").csv(path)
    )


def test_csv_loader_keeps_every_value(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    made = spark.createDataFrame(ODD_CUSTOMERS, RAW["crm_cust_info"])
    _write_comma_file(made, f"{scratch}/odd")
    assert bag(load_csv(spark, f"{scratch}/odd", RAW["crm_cust_info"])) == bag(made)
    table = read_extract(spark, sf001, "crm_cust_info")
    _write_comma_file(table, f"{scratch}/table")
    assert bag(load_csv(spark, f"{scratch}/table", RAW["crm_cust_info"])) == bag(table)


def test_only_an_unquoted_marker_is_null(spark, tmp_path):
    # Made-up fields: quoted and unquoted markers, commas and doubled quotes in quotes, empty fields.
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    (tmp_path / "a.csv").write_bytes(b'a,b,c\r\n"\\N",\\N,\r\n,"x,""y""",""\r\n')
    got = [tuple(r) for r in load_csv(spark, str(tmp_path / "a.csv"), schema).collect()]
    assert got == [("\\N", None, ""), ("", 'x,"y"', "")]


def test_tsv_loader_reads_month_day_year(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(scratch, "products.tsv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("prd_id\tprd_key\tprd_nm\tprd_cost\tprd_line\tprd_start_dt\tprd_end_dt\n")
        fh.write("210\tCO-RF-FR-R92B-58\tHL Road Frame \r\t\tR \t7/1/2012\t\n")
        fh.write("211\tCO-RF-FR-R92R-58\tHL Road Frame\t12\t\t12/31/2011\t2011-12-31\n")
    schema = RAW["crm_prd_info"]

    schema = T.StructType(
        [T.StructField(f.name, T.DateType() if f.name.endswith("_dt") else f.dataType) for f in schema.fields]
    )
    got = sorted(tuple(r) for r in load_tsv(spark, path, schema).collect())
    assert got == [
        (210, "CO-RF-FR-R92B-58", "HL Road Frame \r", None, "R ", dt.date(2012, 7, 1), None),
        (211, "CO-RF-FR-R92R-58", "HL Road Frame", 12, None, dt.date(2011, 12, 31), None),
    ]


def test_streams_resume_after_restart_without_loss_or_duplicates(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_extract(spark, sf001, "crm_sales_details")
    early = F.coalesce(F.col("sls_order_dt"), F.lit(0)) < 20210101
    landing = f"{scratch}/landing"
    for arrival in (raw.where(early), raw.where(~early)):
        arrival.repartition(3).write.mode("append").parquet(landing)
        ingested = ingest_sales(spark, landing, Warehouse.at(spark, f"{scratch}/wh"), f"{scratch}/ck-ingest", max_files_per_trigger=2)
        totals = daily_sales_totals(spark, landing, f"{scratch}/daily", f"{scratch}/ck-daily", max_files_per_trigger=1)
    expected = S.silver_sales(raw)
    assert bag(ingested, drop=("dwh_create_date",)) == bag(expected)
    want = expected.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("sls_sales").cast("bigint").alias("sales_amount"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"),
    )
    assert bag(totals) == bag(want.select(*totals.columns))
    # a third run with nothing new changes nothing
    again = daily_sales_totals(spark, landing, f"{scratch}/daily", f"{scratch}/ck-daily")
    assert bag(again) == bag(totals)


def test_published_gold_relations_share_keys(spark, sf001):
    jobs.publish_gold(spark, sf001).collect()
    fact = spark.table("fact_sales")
    dims = spark.table("dim_customers").select("customer_key")
    assert fact.where(F.col("customer_key").isNotNull()).join(dims, "customer_key", "left_anti").count() == 0


def test_bronze_load_from_comma_separated_extracts(spark, odd):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW:
        _write_comma_file(read_extract(spark, odd, name), f"{scratch}/{name}.csv")
    from_csv, from_parquet = fresh(spark), fresh(spark)
    a = P.load_bronze(spark, scratch, from_csv, layout="csv")
    b = P.load_bronze(spark, odd, from_parquet)
    assert bag(a) == bag(b)
    for name in RAW:
        assert bag(from_csv.read("bronze", name)) == bag(from_parquet.read("bronze", name))


def test_daily_totals_before_anything_arrives(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert current_daily_totals(spark, f"{scratch}/daily").count() == 0


def test_customer_merge_starts_from_loaded_customers(spark, sf001):
    wh = fresh(spark)
    P.load_bronze(spark, sf001, wh).collect()
    P.load_silver(spark, wh).collect()
    n = wh.read("silver", "crm_cust_info").count()
    bronze = wh.read("bronze", "crm_cust_info").where("cst_id IS NOT NULL").drop("cst_create_date_invalid")
    known = bronze.orderBy("cst_id").limit(3)
    assert P.customer_merge(spark, wh, [known]).count() == n
    unseen = known.limit(1).withColumn("cst_id", F.lit(-1).cast("bigint"))
    assert P.customer_merge(spark, wh, [unseen]).count() == n + 1
    P.load_silver(spark, wh).collect()
    assert P.customer_merge(spark, wh, [known]).count() == n


def test_reports_run_in_order(spark, sf001, monkeypatch):
    wh = fresh(spark)

    def broken(*args, **kwargs):
        raise ValueError("x" * 900)

    monkeypatch.setattr(P, "write_silver_quality_report", broken)
    with pytest.raises(ValueError):
        P.warehouse_refresh(spark, sf001, wh)
    assert not wh.exists("reports", "gold_quality")


def test_failed_purge_is_logged_whole(spark, sf001, monkeypatch):
    wh = fresh(spark)

    def broken(*args, **kwargs):
        raise ValueError("x" * 900)

    monkeypatch.setattr(P.B, "purge_invalid_create_dates", broken)
    with pytest.raises(RuntimeError):
        P.load_bronze(spark, sf001, wh)
    (row,) = wh.read("log", "load_log").where("status = 'FAILED'").collect()
    assert row.table_name == "crm_cust_info" and "x" * 900 in row.message


def test_crlf_files_keep_their_last_column(spark, tmp_path):
    # Made-up product lines with Windows line ends, as both layouts may have them.
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("end", T.DateType())])
    (tmp_path / "a.csv").write_bytes(b"id,end\r\n1,2023-01-05\r\n2,2023-01-06\r\n")
    (tmp_path / "a.tsv").write_bytes(b"id\tend\r\n1\t1/5/2023\r\n2\t1/6/2023\r\n")
    for rows_ in (load_csv(spark, str(tmp_path / "a.csv"), schema), load_tsv(spark, str(tmp_path / "a.tsv"), schema)):
        assert [tuple(r) for r in rows_.collect()] == [(1, dt.date(2023, 1, 5)), (2, dt.date(2023, 1, 6))]


def test_each_file_loses_its_first_line_only(spark, tmp_path):
    # Made-up files of one folder: both line ends, different headers, rows that repeat a header, an empty file.
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    for end, sep, load in (("csv", ",", load_csv), ("tsv", "\t", load_tsv)):
        folder = tmp_path / end
        folder.mkdir()
        files = [b"a,b\n1,x\na,b\na,b\n", b"a,b\r\n2,x\r\na,b\r\n", b"b,a\n3,x\na,b\n1,x\r\n", b"a,b\n", b""]
        for k, text in enumerate(files):
            (folder / f"{k} part.{end}").write_bytes(text.replace(b",", sep.encode()))
        got = sorted(tuple(r) for r in load(spark, str(folder), schema).collect())
        assert got == [("1", "x"), ("1", "x\r"), ("2", "x"), ("3", "x")] + [("a", "b")] * 4


def test_stored_tables_have_their_declared_types(spark, sf001, monkeypatch):
    wh = fresh(spark)
    typer = P.B.TYPERS["crm_prd_info"]
    monkeypatch.setitem(P.B.TYPERS, "crm_prd_info", lambda df: typer(df).withColumn("prd_cost", F.col("prd_cost").cast("string")))
    P.load_bronze(spark, sf001, wh).collect()
    P.load_silver(spark, wh).collect()
    P.publish_gold(spark, sf001, wh).collect()
    for layer, tables in (("bronze", BRONZE), ("silver", SILVER), ("gold", GOLD)):
        for name, schema in tables.items():
            assert [(f.name, f.dataType) for f in wh.read(layer, name).schema] == [(f.name, f.dataType) for f in schema], name


def test_silver_report_scans_sales_once(spark, sf001):
    report = R.silver_quality_report(Layers.from_extracts(spark, sf001))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sls_sales#") and plan.count("Relation [sls_ord_num") == 1 and "Relation [cst_id" not in plan


def test_bronze_customers_are_written_once(spark, odd):
    wh = fresh(spark)
    counts = {r.table_name: (r.rows_loaded, r.rows_kept) for r in P.load_bronze(spark, odd, wh).collect()}
    raw = read_extract(spark, odd, "crm_cust_info")
    assert wh.current_version("bronze", "crm_cust_info") == 1
    assert counts["crm_cust_info"] == (raw.count(), wh.read("bronze", "crm_cust_info").count())
    assert wh.read("bronze", "crm_cust_info").where("cst_create_date_invalid").count() == 0


def test_bronze_load_from_tab_separated_extracts(spark, odd):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in RAW.items():
        # A tab file cannot hold tabs or line feeds, nor tell empty text from NULL.
        texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
        table = read_extract(spark, odd, name).withColumns(
            {c: F.nullif(F.regexp_replace(c, r"[\t\n]", " "), F.lit("")) for c in texts}
        )
        # Dates that stand as month/day/year in the table are dates in a tab file, too.
        dates = [c for c in texts if c in TEXT_DATES]
        us = {c: F.when(F.col(c).rlike(r"^\d+/\d+/\d{4}\z"), F.try_to_date(c, "M/d/yyyy")) for c in dates}
        table = table.withColumns({c: F.coalesce(d.cast("string"), F.col(c)) for c, d in us.items()}) if us else table
        table.write.parquet(f"{clean}/{name}.parquet")
        iso = {c: F.when(F.col(c).rlike(r"^\d{4}-\d\d-\d\d\z"), F.try_to_date(c)) for c in dates}
        month_first = {c: F.coalesce(F.date_format(d, "M/d/yyyy"), F.col(c)) for c, d in iso.items()}
        written = table.withColumns(month_first).toPandas() if month_first else table.toPandas()
        with open(f"{scratch}/{name}.tsv", "w", encoding="utf-8", newline="") as fh:
            fh.write("\t".join(table.columns) + "\n")
            for row in written.astype(object).where(written.notna(), None).itertuples(index=False):
                fh.write("\t".join("" if v is None else str(int(v)) if isinstance(v, float) else str(v) for v in row) + "\n")
    from_tabs, from_parquet = fresh(spark), fresh(spark)
    P.load_bronze(spark, scratch, from_tabs, layout="tsv")
    P.load_bronze(spark, clean, from_parquet)
    for name in RAW:
        assert bag(from_tabs.read("bronze", name)) == bag(from_parquet.read("bronze", name)), name


def test_streamed_lines_reach_the_published_fact(spark, sf001):
    wh = fresh(spark)
    P.load_bronze(spark, sf001, wh)
    P.load_silver(spark, wh)
    before = wh.read("silver", "crm_sales_details").count()
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{scratch}/landing")
    assert ingest_sales(spark, f"{scratch}/landing", wh, f"{scratch}/ck").count() == before
    line = read_extract(spark, sf001, "crm_sales_details").limit(1).withColumn("sls_ord_num", F.lit("SO-STREAMED"))
    line.write.mode("append").parquet(f"{scratch}/landing")
    for _ in range(2):  # a second start finds nothing new
        assert ingest_sales(spark, f"{scratch}/landing", wh, f"{scratch}/ck").count() == before + 1
    P.publish_gold(spark, sf001, wh)
    other = spark.newSession()
    P.open_gold(Warehouse.at(other, wh.root))
    assert other.table("fact_sales").where("order_number = 'SO-STREAMED'").count() == 1
    P.load_silver(spark, wh)
    assert wh.read("silver", "crm_sales_details").count() == before


def test_stream_into_an_empty_warehouse_before_anything_arrives(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{scratch}/landing")
    assert ingest_sales(spark, f"{scratch}/landing", fresh(spark), f"{scratch}/ck").count() == 0


def test_compacting_daily_totals_changes_none(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table = f"{scratch}/landing", f"{scratch}/daily"
    raw = read_extract(spark, sf001, "crm_sales_details")
    for arrival, limit in ((raw.where("sls_quantity = 1"), 1), (raw.where("NOT sls_quantity <=> 1"), None)):
        arrival.repartition(2).write.mode("append").parquet(landing)
        totals = daily_sales_totals(spark, landing, table, f"{scratch}/ck", max_files_per_trigger=limit)
        before = bag(totals)
        compact_daily_totals(spark, table)
        after = current_daily_totals(spark, table)
        assert bag(after) == before
        assert all("upto=" in f for f in after.inputFiles())
    assert sum(r.n_lines for r in after.collect()) == raw.count()
