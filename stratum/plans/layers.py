"""Lazy access to every layer of one warehouse build.

``Layers`` builds bronze, silver and gold DataFrames from the raw extracts (or
from stored tables) once per object, so a job that needs both dimensions and
the fact numbers each dimension only once and the fact uses exactly those keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stratum.plans import bronze as B
from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.plans.parallel import run_concurrently
from stratum.rules import DEFAULT, Rules
from stratum.sources.extracts import read_extract


class Layers:
    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame],
        rules: Rules = DEFAULT,
        at=None,
        *,
        bronze_reader: Callable[[str], DataFrame] | None = None,
        silver_reader: Callable[[str], DataFrame] | None = None,
        dimensions: dict[str, DataFrame] | None = None,
    ):
        """``raw`` reads an extract by name.  Optional readers take stored bronze or
        silver tables instead of deriving them, and ``dimensions`` supplies
        already-numbered ``dim_customers`` / ``dim_products``, and ``fact_sales`` if it
        was built on them."""
        self.spark = spark
        self._raw = raw
        self.rules = rules
        self.at = at
        self._bronze_reader = bronze_reader
        self._silver_reader = silver_reader
        self._memo: dict[str, object] = dict(dimensions or {})

    @classmethod
    def from_extracts(cls, spark: SparkSession, source_dir: str, rules: Rules = DEFAULT, at=None):
        return cls(spark, lambda name: read_extract(spark, source_dir, name), rules, at)

    def _once(self, key: str, build: Callable[[], object]):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # -- raw and bronze --------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return self._raw(name)

    def typed(self, name: str) -> DataFrame:
        """Bronze as loaded (markers included), before the customer purge."""
        return B.TYPERS[name](self.raw(name))

    def bronze(self, name: str) -> DataFrame:
        """Bronze after the purge of customers with an invalid create date."""
        if self._bronze_reader is not None:
            return self._bronze_reader(name)
        df = self.typed(name)
        if name == "crm_cust_info":
            df = B.purge_invalid_create_dates(df)
        return df

    # -- silver ----------------------------------------------------------------
    @property
    def reads_stored_silver(self) -> bool:
        return self._silver_reader is not None

    def silver(self, name: str) -> DataFrame:
        if self._silver_reader is not None:
            return self._silver_reader(name)
        return self._once(f"silver_{name}", lambda: S.MODELS[name](self.bronze(name), self.rules, self.at))

    def product_costs(self) -> DataFrame:
        """``prd_key``, ``prd_start_dt`` and ``prd_cost`` of silver products, without rebuilding end dates."""
        columns = ("prd_key", "prd_start_dt", "prd_cost")
        if self._silver_reader is not None:
            return self._silver_reader("crm_prd_info").select(*columns)
        cleaned = S.product_columns(self.rules)
        return S.product_keys(self.bronze("crm_prd_info")).select(*[cleaned[c].alias(c) for c in columns])

    # -- gold ------------------------------------------------------------------
    def customer_rows(self) -> DataFrame:
        return G.customer_rows(
            self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101")
        )

    def product_rows(self) -> DataFrame:
        return G.product_rows(self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2"))

    def _dimension(self, which: str) -> tuple[DataFrame, int | None]:
        def build():
            if which == "dim_customers":
                return G.dim_customers_counted(
                    self.silver("crm_cust_info"),
                    self.silver("erp_cust_az12"),
                    self.silver("erp_loc_a101"),
                )
            return G.dim_products_counted(self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2"))

        built = self._once(which, build)
        return built if isinstance(built, tuple) else (built, None)

    def dim_customers(self) -> DataFrame:
        return self._dimension("dim_customers")[0]

    def dim_products(self) -> DataFrame:
        return self._dimension("dim_products")[0]

    def dim_rows(self, which: str) -> int:
        """Exact row count of a numbered dimension (known from numbering, else counted)."""
        name = "dim_customers" if which == "customers" else "dim_products"
        dim, n = self._dimension(name)
        return n if n is not None else self._once(f"{name}_rows", lambda: dim.count())

    def dimensions(self) -> None:
        """Number both dimensions, as two concurrent jobs when neither exists yet."""
        missing = [d for d in ("dim_customers", "dim_products") if d not in self._memo]
        if len(missing) == 2:
            run_concurrently({d: (lambda d=d: self._dimension(d)) for d in missing})

    def fact_sales(self, product_attributes=(), customer_attributes=()) -> DataFrame:
        """The fact, taken as supplied when it was and no dimension attributes are asked for."""
        if "fact_sales" in self._memo and not (product_attributes or customer_attributes):
            return self._memo["fact_sales"]
        self.dimensions()
        return G.fact_sales(
            self.silver("crm_sales_details"),
            self.dim_products(),
            self.dim_customers(),
            product_attributes=product_attributes,
            customer_attributes=customer_attributes,
            products_rows=self.dim_rows("products"),
            customers_rows=self.dim_rows("customers"),
        )
