"""Read and format multiline CSV, where quoted fields may contain line breaks."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, replace, when
from pyspark.sql.streaming import DataStreamReader

from brewline.schemas import to_ddl

LINE_ENDS = {"LF": "\n", "CRLF": "\r\n", "CR": "\r"}


def read_quoted(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    fields: Sequence[str],
    line_end: str,
) -> DataFrame:
    """Read the CSV files under ``folder`` as strings. Only unquoted empty fields become null.

    Records with the wrong field count keep their raw text in ``malformed``. Files are not
    splittable, since record boundaries can't be found mid-file, so each streams through one task.
    """
    return reader.schema(to_ddl(dict.fromkeys([*fields, "malformed"], "string"))).csv(
        folder,
        multiLine=True,
        lineSep=LINE_ENDS[line_end],
        escape='"',
        charToEscapeQuoteEscaping='"',
        # With the default nullValue, even quoted empty strings would be read as null.
        nullValue=uuid.uuid4().hex,
        columnNameOfCorruptRecord="malformed",
    )


def csv_record(columns: Sequence[Column]) -> Column:
    """Format a CSV record with no line ending. Nulls are left empty; empty strings are quoted."""

    def format_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[,"\r\n]|\A\z'), quoted).otherwise(
            coalesce(text, lit(""))
        )

    return concat_ws(",", *map(format_field, columns))
