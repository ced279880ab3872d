"""Target table definitions and schema enforcement."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableColumn:
    """A column of a target table. ``data_type`` is a Spark SQL type name."""

    name: str
    data_type: str = "string"
    comment: str = ""
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A target table, defined by its unqualified name and ordered columns."""

    name: str
    columns: tuple[TableColumn, ...]

    @property
    def column_names(self) -> list[str]:
        """The column names in schema order."""
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for a DataFrameReader."""
        return ", ".join(
            f"`{column.name}` {column.data_type}" for column in self.columns
        )

    def named(self, name: str) -> "Table":
        """Return a copy of this definition with a different name."""
        return replace(self, name=name)

    def with_columns(self, *columns: TableColumn) -> "Table":
        """Return a copy of this definition with ``columns`` appended."""
        return replace(self, columns=self.columns + columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name, ordered and cast to match its schema.

        A null in a required column fails the write. Parquet tables accept ``NOT NULL`` in their
        DDL but do not enforce it.
        """
        return df.select(
            [self._conformed(column).alias(column.name) for column in self.columns]
        )

    def _conformed(self, column: TableColumn) -> Column:
        value = F.col(column.name).cast(column.data_type)
        if not column.required:
            return value
        return F.coalesce(
            value, F.raise_error(f"{self.name}.{column.name} is required but null")
        )
