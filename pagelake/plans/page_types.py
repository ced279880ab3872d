"""Define and load new record types declaratively, without custom extraction code."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.functions.text import any_null, to_integer
from pagelake.operators.extract import explode_with_position, with_fields
from pagelake.operators.fields import Attribute, AllMatches, Text
from pagelake.operators.pages import extract_current_fields
from pagelake.plans.schemas import REASON
from pagelake.sinks.tables import Table, TableColumn
from pagelake.sinks.warehouse import NEW_NAMESPACE, LoadReport, Target, Warehouse
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize


@dataclass(frozen=True)
class RecordField:
    """A column definition for a page type, with its HTML source and target Spark SQL type."""

    name: str
    source: Text | Attribute
    data_type: str = "string"
    required: bool = False


@dataclass(frozen=True)
class PageType:
    """The fields and target table for records matching ``selector``.

    Each record also includes its page URL and its position on the page, assigned before validation.
    """

    table_name: str
    selector: str
    fields: tuple[RecordField, ...]
    url_column: str = "url"
    number_column: str = "record_no"

    def table(self) -> Table:
        """Return the table definition for accepted records."""
        columns = (
            TableColumn(
                field.name,
                field.data_type,
                f"Read from {self.selector}",
                field.required,
            )
            for field in self.fields
        )
        return self._keyed(self.table_name).with_columns(*columns)

    def rejects_table(self) -> Table:
        """Return the table definition for rejected records."""
        raw_column = TableColumn(
            "raw", "map<string,string>", "The text of each field as it was found"
        )
        return self._keyed(f"{self.table_name}_rejects").with_columns(
            REASON, raw_column
        )

    def extraction(self) -> dict[str, AllMatches]:
        """Return the extraction spec that collects each record's raw text into ``records``."""
        sources = {_text_column_name(field): field.source for field in self.fields}
        return {"records": AllMatches(self.selector, sources)}

    def _keyed(self, name: str) -> Table:
        url_column = TableColumn(self.url_column, comment="Address of the page")
        number_column = TableColumn(
            self.number_column, "int", "Position on the page, from 1"
        )
        return Table(name, (url_column, number_column))


READING_LIST = PageType(
    table_name="course_books",
    selector="ul.literature>li",
    fields=(
        RecordField("author", Text("span.author")),
        RecordField("title", Text("i"), required=True),
        RecordField("published_year", Text("span.year"), "int"),
    ),
    url_column="course_url",
    number_column="book_no",
)


def cast_records(parsed_pages: DataFrame, page_type: PageType) -> DataFrame:
    """Return one typed row per extracted record, with ``reason`` and ``raw`` set for rejects."""
    fields = page_type.fields
    text_columns = map(_text_column_name, fields)
    records = explode_with_position(
        parsed_pages.select("url", "records"), "records", "record_no"
    )

    required_columns = (_text_column_name(field) for field in fields if field.required)
    reason = F.when(any_null(*required_columns), outcomes.MISSING_FIELD)
    for field in fields:
        cast_failed = (
            F.isnotnull(_text_column_name(field)) & _cast_field(field).isNull()
        )
        reason_code = (
            outcomes.BAD_INTEGER if field.data_type == "int" else outcomes.BAD_VALUE
        )
        reason = reason.when(cast_failed, reason_code)
    raw_values = F.map_from_arrays(
        F.lit([field.name for field in fields]), F.array(*text_columns)
    )

    return records.filter(F.col("record_no") > 0).select(
        F.col("url").alias(page_type.url_column),
        F.col("record_no").alias(page_type.number_column),
        *(_cast_field(field).alias(field.name) for field in fields),
        reason.alias("reason"),
        F.when(reason.isNotNull(), raw_values).alias("raw"),
    )


def append_records(
    pages: DataFrame, page_type: PageType, warehouse: Warehouse
) -> LoadReport:
    """Parse pages and append each record to the target table, or the rejects table if invalid."""
    parsed_pages = with_fields(pages.select("url", "html"), page_type.extraction())
    return _append_parsed_records(parsed_pages, page_type, warehouse)


def load_custom_page_type(
    spark: SparkSession,
    data_dir: str,
    *,
    page_type: PageType = READING_LIST,
    target: Target = NEW_NAMESPACE,
) -> DataFrame:
    """Load ``page_type`` records (reading lists by default) from the current course pages."""
    warehouse = target.open(spark)
    parsed_pages = extract_current_fields(
        read_table(spark, data_dir, "course_pages"), page_type.extraction()
    )
    _append_parsed_records(parsed_pages, page_type, warehouse)
    return warehouse.read(page_type.table())


def _append_parsed_records(
    parsed_pages: DataFrame, page_type: PageType, warehouse: Warehouse
) -> LoadReport:
    records = materialize(cast_records(parsed_pages, page_type))
    warehouse.ensure(page_type.table(), page_type.rejects_table())
    warehouse.append(page_type.rejects_table(), records.filter(F.isnotnull("reason")))
    return warehouse.append(page_type.table(), records.filter(F.isnull("reason")))


def _text_column_name(field: RecordField) -> str:
    return f"_text_of_{field.name}"


def _cast_field(field: RecordField) -> Column:
    text = F.col(_text_column_name(field))
    return (
        to_integer(text) if field.data_type == "int" else text.try_cast(field.data_type)
    )
