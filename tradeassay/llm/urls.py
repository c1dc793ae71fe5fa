"""Column expressions that derive hosts and sort keys from URLs. Any string is accepted."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    trim,
    when,
)

# Skips the scheme and user info; the capture groups are host, port, path and query.
_URL_PARTS_PATTERN = (
    r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)


def host(url: Column) -> Column:
    """Return the lowercase host without a leading ``www.``, or an empty string if there is none."""
    return regexp_replace(_part(url, 1), r"^www\d*\.|\.$", "")


def url_key(url: Column) -> Column:
    """Return the SURT key used by web archive indexes, such as ``com,example)/path?a=1&b=2``.

    The key sorts a site's pages together. It is identical for URLs that differ only in scheme,
    case, ``www.``, a default port, a trailing slash, query parameter order or the fragment.
    """
    query_params = sort_array(array_remove(split(_part(url, 4), "&"), ""))
    return concat(
        array_join(reverse(split(host(url), r"\.")), ","),
        regexp_replace(_part(url, 2), "^:(80|443)?$", ""),
        lit(")/"),
        regexp_replace(_part(url, 3), "^/|/$", ""),
        when(size(query_params) > 0, "?").otherwise(""),
        array_join(query_params, "&"),
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(
        lower(trim(coalesce(url, lit("")))), _URL_PARTS_PATTERN, group
    )
