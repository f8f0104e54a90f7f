"""Column expressions for tokenizing text and parsing URLs, using only Spark built-in functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

from dealtrail.functions import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: ColumnOrName) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`.

    Returns an empty string if the URL has no `://`.
    """
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def url_query(url: ColumnOrName) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 3)
