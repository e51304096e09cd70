"""Declarations of the star: dimensions, the fact and the car-sales instance.

A dimension is named by its table, natural key, attributes and surrogate key; a
fact by its table, dimensions and additive measures.  Every load in
``lakestar.plans`` is driven by these declarations rather than by per-table code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestar.functions.scalar import split_prefix

# The bronze columns, in file order, with their Spark types.
BRONZE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Branch_ID", "string"),
    ("Dealer_ID", "string"),
    ("Model_ID", "string"),
    ("Revenue", "bigint"),
    ("Units_Sold", "bigint"),
    ("Date_ID", "string"),
    ("Day", "int"),
    ("Month", "int"),
    ("Year", "int"),
    ("BranchName", "string"),
    ("DealerName", "string"),
    ("Product_Name", "string"),
)
BRONZE_NAMES: tuple[str, ...] = tuple(name for name, _ in BRONZE_COLUMNS)
BRONZE_DDL = ", ".join(f"{name} {kind}" for name, kind in BRONZE_COLUMNS)
SILVER_NAMES: tuple[str, ...] = BRONZE_NAMES + ("Model_Category", "RevPerUnit")


@dataclass(frozen=True)
class Dimension:
    """A type-1 dimension: one row per natural key, attributes overwritten in place.

    ``attributes`` maps each stored attribute to the expression that derives it
    from a silver row; a plain column name copies that column.
    """

    name: str
    natural_key: str
    surrogate_key: str
    attributes: dict[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def attribute_names(self) -> list[str]:
        return list(self.attributes)

    @property
    def columns(self) -> list[str]:
        return [self.natural_key, *self.attributes, self.surrogate_key]

    def ddl(self) -> str:
        parts = [f"{self.natural_key} string"]
        parts += [f"{a} string" for a in self.attributes]
        parts.append(f"{self.surrogate_key} bigint")
        return ", ".join(parts)

    def members_source(self) -> list[Column]:
        """Columns that take a silver row to (natural key, attributes)."""
        return [F.col(self.natural_key)] + [
            expr().alias(name) for name, expr in self.attributes.items()]


@dataclass(frozen=True)
class Fact:
    """A fact at the grain of its dimensions' surrogate keys.

    ``measures`` are summed within a batch; ``ratio`` is recomputed from the sums
    as ``(name, numerator, denominator)``.
    """

    name: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    ratio: tuple[str, str, str] | None = None

    @property
    def keys(self) -> list[str]:
        return [d.surrogate_key for d in self.dimensions]

    @property
    def natural_keys(self) -> list[str]:
        return [d.natural_key for d in self.dimensions]

    @property
    def columns(self) -> list[str]:
        ratio = [self.ratio[0]] if self.ratio else []
        return [*self.measures, *ratio, *self.keys]

    def ddl(self) -> str:
        parts = [f"{m} bigint" for m in self.measures]
        if self.ratio:
            parts.append(f"{self.ratio[0]} double")
        parts += [f"{k} bigint" for k in self.keys]
        return ", ".join(parts)


@dataclass(frozen=True)
class Star:
    """A fact and its dimensions, loaded together batch by batch."""

    fact: Fact

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        return self.fact.dimensions

    @property
    def table_names(self) -> list[str]:
        return [d.name for d in self.dimensions] + [self.fact.name]

    def dimension(self, name: str) -> Dimension:
        for dim in self.dimensions:
            if dim.name == name:
                return dim
        raise KeyError(name)


# The car-sales warehouse.  The model category is the whole Model_ID, as silver
# stores it; MODEL_BY_PREFIX is the declared alternative keyed by make prefix.
DIM_BRANCH = Dimension("dim_branch", "Branch_ID", "dim_branch_key",
                       {"BranchName": lambda: F.col("BranchName")})
DIM_DEALER = Dimension("dim_dealer", "Dealer_ID", "dim_dealer_key",
                       {"DealerName": lambda: F.col("DealerName")})
DIM_DATE = Dimension("dim_date", "Date_ID", "dim_date_key", {})
DIM_MODEL = Dimension("dim_model", "Model_ID", "dim_model_key",
                      {"Model_Category": lambda: F.col("Model_Category")})
MODEL_BY_PREFIX = Dimension("dim_model", "Model_ID", "dim_model_key",
                            {"Model_Category": lambda: split_prefix("Model_ID")})

FACT_SALES = Fact("fact_sales", (DIM_BRANCH, DIM_DEALER, DIM_DATE, DIM_MODEL),
                  ("Revenue", "Units_Sold"), ("RevPerUnit", "Revenue", "Units_Sold"))
CAR_SALES = Star(FACT_SALES)
