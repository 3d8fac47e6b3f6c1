"""Extract the visible text from HTML pages, preserving its layout.

Spark tokenises each page into tags and text and drops comments, scripts and styles, which often make up most of the
page. The remaining tokens are parsed into a tree and rendered page by page, without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.corpus import limit_arrow_batch_size, sanitize_text
from playtally.llm.html_layout import render
from playtally.llm.html_tree import build_tree

# Raw text elements, whose content is not parsed as markup, grouped by whether browsers display them.
_HIDDEN_RAW_TAGS = "iframe|noembed|noframes|noscript|script|style|title"
_VISIBLE_RAW_TAGS = "textarea|xmp"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_ELEMENT = rf"<({_HIDDEN_RAW_TAGS}|{_VISIBLE_RAW_TAGS})(?=[\s/>]){_ATTRIBUTES}>?.*?(?=</\1[\s/>]|\z)"
_TAG = rf"</?[a-z]{_ATTRIBUTES}>?"
_DECLARATION = r"<[!?/][^>]*+>?"
_TOKEN = rf"(?is)[^<]++|{_COMMENT}|{_RAW_ELEMENT}|{_TAG}|{_DECLARATION}|<"
_HIDDEN_TOKEN = rf"(?i)^<(?:[!?]|/[^a-z]|(?:{_HIDDEN_RAW_TAGS})[\s/>])"


def extract_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add each page's visible text as the `output` column, replacing any existing column of that name.

    Paragraphs and headings are separated by blank lines, list items get bullets or numbers with a hanging indent, table
    cells are aligned, and preformatted text keeps its whitespace. Text hidden by its element, an attribute or an inline
    style is omitted; style sheets are ignored. Menus and footers are visible, so they are kept. Malformed markup is
    repaired much as in browsers. A null or empty page yields an empty string, and each row is rendered independently.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @F.arrow_udf("string")
    def render_pages(tokens: pa.Array) -> pa.Array:
        return pa.array(
            [render(build_tree(page.as_py())) for page in tokens], pa.string()
        )

    return pages.withColumn(output, render_pages(markup_tokens(sanitize_text(html))))


def markup_tokens(html: Column) -> Column:
    """Tokenise HTML into tags and text in document order, dropping comments, declarations and hidden raw text."""
    return F.filter(
        F.regexp_extract_all(html, F.lit(_TOKEN), 0),
        lambda token: ~token.rlike(_HIDDEN_TOKEN),
    )
