"""Extract visible text from web pages, preserving block, list and table layout."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from admart.llm.html_layout import render


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace a `text` column with each page's visible text, without a shuffle.

    Paragraphs and headings are separated by a blank line, list items get a bullet or number and a
    hanging indent, and table cells are aligned in columns. Navigation and footers are visible, so
    they are kept. Scripts, the head, and closed dialogs and details are excluded, as is anything
    hidden by the `hidden` attribute, an inline style, or one of the page's tag, class or id rules.
    Conflicting rules follow the CSS cascade: importance, then specificity, then source order.

    Malformed and truncated markup is repaired on a best-effort basis, with no length or depth
    limit. A null page produces null and an empty page an empty string. Rows are processed
    independently, so ids, duplicates and other columns have no effect. Empty input produces
    empty output.
    """

    @arrow_udf("string")
    def render_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (render(page.as_py()) if page.is_valid else None for page in batch)
            yield pa.array(texts, pa.string())

    return pages.withColumn("text", render_pages(col(html_col).cast("string")))
