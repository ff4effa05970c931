"""Reports over a few made-up rows, with results worked out by hand."""

from decimal import Decimal

import pytest

from stratum.operators import history
from stratum.plans import pipelines as P
from stratum.plans import reports as R
from stratum.plans.layers import Layers
from stratum.schemas import RAW
from stratum.sources.storage import Warehouse

# Made-up extracts: Ann twice (the newer row wins), Bob with an impossible create date
# (purged), Cy without a birthdate or country; two versions of one bike; a line with an
# unknown customer.
ROWS = {
    "crm_cust_info": [
        (1, "CR1", "Ann", "A", "S", "F", "2024-01-01"),
        (1, "CR1", "Ann", "B", "M", "F", "2024-02-01"),
        (2, "CR2", "Bob", "B", "M", "M", "2024-02-30"),
        (3, "CR3", "Cy", "C", None, None, None),
    ],
    "crm_prd_info": [
        (10, "BI-RB-P-1", "Bike", 5, "R", "2020-01-01", None),
        (11, "BI-RB-P-1", "Bike", 6, "R", "2021-01-01", None),
    ],
    "crm_sales_details": [
        ("SO1", "P-1", 1, 20240105, 20240106, 20240107, Decimal(20), 2, Decimal(10)),
        ("SO2", "P-1", 1, 20240205, 20240206, 20240207, Decimal(10), 1, Decimal(10)),
        ("SO3", "P-1", 3, 0, 20240206, 20240207, Decimal(10), 1, Decimal(10)),
        ("SO4", "P-1", 99, 20241305, 20240206, 20240207, Decimal(10), 1, Decimal(10)),
    ],
    "erp_cust_az12": [("NASCR1", "1980-05-05", "F"), ("CR1x", "", "M")],
    "erp_loc_a101": [("CR-1", "DE"), ("CR-3", None), ("CR-3", "US")],
    "erp_px_cat_g1v2": [("BI_RB", "Bikes", "Road", "Yes")],
}


@pytest.fixture()
def layers(spark):
    return Layers(spark, lambda name: spark.createDataFrame(ROWS[name], RAW[name]))


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_layer_counts(layers, monkeypatch):
    numbered = []
    number = history.assign_surrogate_key
    monkeypatch.setattr(history, "assign_surrogate_key", lambda *a: numbered.append(a[1]) or number(*a))
    got = found(R.layer_reconciliation(layers), "entity", "raw_rows", "bronze_rows", "silver_rows", "gold_rows", "lost_rows")
    # Cy has two countries and so two dimension rows and, for one line, two fact rows.
    assert got == [("customers", 4, 3, 2, 3, 1), ("products", 2, 2, 2, 1, 0), ("sales", 4, 4, 4, 5, 0)]
    assert len(numbered) == 1  # the product history is put in order once


def test_differences_between_rule_sets(spark):
    # Made-up rows: a name with a line break inside, a missing cost, an unknown gender.
    rows = {
        **ROWS,
        "crm_cust_info": [(1, "CR1", "An\rn", "B", "M", "F", "2024-02-01"), *ROWS["crm_cust_info"]],
        "crm_prd_info": [(10, "BI-RB-P-1", "Bike", None, "R", "2020-01-01", None), ROWS["crm_prd_info"][1]],
        "erp_cust_az12": [("NASCR1", "1980-05-05", "F"), ("CR1x", "", "?")],
    }
    wh = Warehouse.for_session(spark)
    got = P.silver_rule_differences(Layers(spark, lambda name: spark.createDataFrame(rows[name], RAW[name])), wh)
    assert got.count() == 7 + 8 + 9 + 3 + 2 + 4
    assert found(got.where("n_differ > 0"), "table_name", "column_name", "n_rows", "n_differ") == [
        ("crm_cust_info", "cst_firstname", 2, 1), ("crm_prd_info", "prd_cost", 2, 1), ("erp_cust_az12", "gen", 2, 1),
    ]
    assert found(wh.read(P.HAND_RUN_LAYER, "crm_prd_info"), "prd_id", "prd_cost") == [(10, None), (11, 6)]


def test_customers_per_country(layers):
    got = found(R.approx_customers_per_country(layers), "country", "approx_customers")
    assert got == [("Germany", 1.0), ("United States", 1.0), ("n/a", 1.0)]


def test_customer_numbers_known_to_each_source(layers):
    columns = ["customer_number", "in_crm", "in_demographics", "in_locations", "n_demographics", "n_locations"]
    assert found(R.customer_key_alignment(layers), *columns) == [
        ("CR1", True, True, True, 1, 1),
        ("CR1x", False, True, False, 1, 0),
        ("CR3", True, False, True, 0, 2),
    ]


def test_invalid_dates_are_kept_and_counted(layers):
    dates = R.InvalidDates(layers)
    assert found(dates.rows, "table_name", "column_name", "value") == [
        ("crm_cust_info", "cst_create_date", "2024-02-30"),
        ("crm_sales_details", "sls_order_dt", "0"),
        ("crm_sales_details", "sls_order_dt", "20241305"),
        ("erp_cust_az12", "bdate", ""),
    ]
    assert found(dates.counts(), "column_name", "n_present", "n_invalid") == [
        ("bdate", 2, 1), ("cst_create_date", 3, 1), ("prd_end_dt", 0, 0), ("prd_start_dt", 2, 0),
        ("sls_due_dt", 4, 0), ("sls_order_dt", 4, 2), ("sls_ship_dt", 4, 0),
    ]
