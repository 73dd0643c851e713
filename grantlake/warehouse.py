"""The seven-table warehouse as a bundle of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

TABLES = ("patents", "inventors", "companies", "patent_inventor", "patent_company", "cpc_sections", "patent_cpc")


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables; each may be lazy (a plan) or read from storage."""

    patents: DataFrame
    inventors: DataFrame
    companies: DataFrame
    patent_inventor: DataFrame
    patent_company: DataFrame
    cpc_sections: DataFrame
    patent_cpc: DataFrame
    # True when the link tables are known to hold each (patent, entity) pair
    # once (a validated, stored build): per-entity distinct patent counts
    # are then plain row counts, saving a shuffle.
    unique_links: bool = False

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def register(self, prefix: str = "") -> None:
        """Expose every table as a temporary view for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)
