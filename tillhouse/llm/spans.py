"""Helpers for text spans detected by a scan. Offsets are in code points, and the end is exclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, make_valid_utf8, struct, transform

from tillhouse.llm.tasks import make_scalar_udf


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return concat_ws(
        ",",
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
    )


def redact(df: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` with `[kind]`. Overlapping spans are merged; null text stays null."""

    def redact_row(row: dict) -> str | None:
        text, parts, cursor = row["text"], [], 0
        for span in sorted(
            row["spans"] or [], key=lambda span: (span["start"], -span["end"])
        ):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
            cursor = max(cursor, span["end"])
        return text and "".join([*parts, text[cursor:]])

    udf_input = struct(make_valid_utf8("text").alias("text"), "spans")
    return df.withColumn(
        "text", make_scalar_udf(df.sparkSession, redact_row, "string")(udf_input)
    )
