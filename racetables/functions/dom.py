"""Column expressions that navigate a page digest (see ``racetables.functions.markup``).

An element ``e`` of ``digest.els`` is a struct; its descendants are the slice
``els[e.i + 1 : e.end]`` and its text nodes the slice ``texts[e.t0 : e.t1]``, so every
"find inside", "text of" and class test below is a native higher-order function over
arrays held on the page row: no explode, no shuffle and no Python.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from racetables.functions import markup

# Executors receive the digest code with the task instead of importing the package.
cloudpickle.register_pickle_by_value(markup)

ELEMENT_TYPE = StructType([
    StructField("i", IntegerType()),
    StructField("tag", StringType()),
    StructField("cls", ArrayType(StringType())),
    StructField("href", StringType()),
    StructField("src", StringType()),
    StructField("end", IntegerType()),
    StructField("t0", IntegerType()),
    StructField("t1", IntegerType()),
    StructField("txt", StringType()),
])
DIGEST_TYPE = StructType([
    StructField("texts", ArrayType(StringType())),
    StructField("els", ArrayType(ELEMENT_TYPE)),
    StructField("error", StringType()),
])


def digest_pages(df: DataFrame, html_col: str = "html", out_col: str = "digest",
                 keep=markup.DEFAULT_TAGS, kind_col: str | None = None,
                 keep_by_kind: dict | None = None) -> DataFrame:
    """Replace ``html_col`` by its digest, in one Arrow-batched Python pass.  With
    ``keep_by_kind`` each page kind keeps only the tags its rules read."""
    fields = [f for f in df.schema.fields if f.name != html_col]
    out = StructType(fields + [StructField(out_col, DIGEST_TYPE)])
    fn = functools.partial(markup.digest_batches, html_col=html_col, out_col=out_col, keep=keep,
                           kind_col=kind_col, keep_by_kind=keep_by_kind)
    return df.mapInArrow(fn, out)


def is_tag(e: Column, tag: str) -> Column:
    return e["tag"] == F.lit(tag)


def has_class(e: Column, token: str) -> Column:
    """One of the element's class tokens equals ``token``."""
    return F.array_contains(e["cls"], token)


def class_contains(e: Column, part: str) -> Column:
    """One of the element's class tokens contains ``part``."""
    return F.exists(e["cls"], lambda c: c.contains(part))


def class_is(e: Column, value: str) -> Column:
    """The whole class attribute, tokens joined by one space, equals ``value``
    (compared token by token; a doubled space in ``value`` never matches)."""
    return e["cls"] == F.array(*[F.lit(t) for t in value.split(" ")])


def class_matches(e: Column, cls: str) -> Column:
    """Class selection for extraction rules: a token, or the whole attribute when
    ``cls`` contains a space."""
    return class_is(e, cls) if " " in cls else has_class(e, cls)


def descendants(els: Column, e: Column) -> Column:
    return F.slice(els, e["i"] + 2, e["end"] - e["i"] - 1)


def find_all(els: Column, e: Column, pred) -> Column:
    return F.filter(descendants(els, e), pred)


def find(els: Column, e: Column, pred) -> Column:
    """First descendant satisfying ``pred``, else null."""
    return F.get(find_all(els, e, pred), 0)


def let(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once (Catalyst would otherwise inline an
    expensive lookup at every use inside a lambda)."""
    return F.get(F.transform(F.array(value), fn), 0)


def nodes(texts: Column, e: Column) -> Column:
    """Stripped, non-empty text nodes under the element."""
    return let(e, lambda x: F.slice(texts, x["t0"] + 1, x["t1"] - x["t0"]))


def _joined(texts: Column, x: Column, sep: str) -> Column:
    joined = F.array_join(F.slice(texts, x["t0"] + 1, x["t1"] - x["t0"]), sep)
    return F.coalesce(x["txt"], joined) if sep == "" else joined


def text(texts: Column, e: Column, sep: str = "") -> Column:
    """Text under the element, '' when the element is missing (the recorded ``txt``
    when there is one and no separator is wanted)."""
    return F.coalesce(let(e, lambda x: _joined(texts, x, sep)), F.lit(""))


def cell_texts(texts: Column, tds: Column) -> Column:
    """Text of each cell of a list of cells."""
    return F.transform(tds, lambda td: _joined(texts, td, ""))


def tables_with_class(els: Column, token: str) -> Column:
    return F.filter(els, lambda e: is_tag(e, "table") & has_class(e, token))
