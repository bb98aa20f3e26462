"""Name and schema definitions for stored tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableLayout:
    """A table's name and its schema, as a DDL string of the form "name type, name type"."""

    name: str
    schema: str

    @property
    def column_types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, which the optimizer prunes from any plan."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.column_types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")
