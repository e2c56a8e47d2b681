"""Column expressions over path strings.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and are pushed down with the rest of a plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URI scheme followed by its ':/' or '://'.
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*:/{1,2})"

# File extensions read as images, compared in lower case.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_slash(c) -> Column:
    """The path without any trailing '/'."""
    return F.regexp_replace(_col(c), "/+$", "")


def collapse_slashes(c) -> Column:
    """Collapse each run of '/' after the scheme's ':/' or '://' to one '/'."""
    c = _col(c)
    scheme = F.regexp_extract(c, _SCHEME, 1)
    rest = F.substring(c, F.length(scheme) + 1, F.lit(1 << 30))
    return F.when(c.isNull(), None).otherwise(F.concat(scheme, F.regexp_replace(rest, "/{2,}", "/")))


def is_dir(c) -> Column:
    return _col(c).endswith("/")


def join_path(base, rel) -> Column:
    """``base`` without trailing '/', then exactly one '/', then ``rel``."""
    return F.concat(strip_trailing_slash(base), F.lit("/"), _col(rel))


def dir_prefixes(c) -> Column:
    """Every prefix of the path that ends in '/', shortest first (an array).

    A path with d slashes yields d prefixes. For exploding, prefer
    :func:`prefix_count` with :func:`nth_prefix`, which stay in generated code.
    """
    c = _col(c)
    parts = F.split(c, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )


def prefix_indexes(c) -> Column:
    """1..d for a path with d slashes (empty when it has none), to explode into prefixes."""
    n = slash_count(c)
    return F.when(n >= 1, F.sequence(F.lit(1), n.cast("int")))


def nth_prefix(path_col: str, i_col: str) -> Column:
    """The prefix of the path column up to and including its ``i``-th '/' (both column names)."""
    return F.expr(f"concat(substring_index(`{path_col}`, '/', `{i_col}`), '/')")


def file_name(c) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def extension(name) -> Column:
    """Lower-cased text after the last '.' of a file name; '' if there is none or only a leading one."""
    name = _col(name)
    ext = F.regexp_extract(name, r"^.+\.([^.]*)$", 1)
    return F.lower(ext)


def image_extension(name) -> Column:
    """Lower-cased text after the last '.' of a file name ('' when there is no '.').

    Unlike :func:`extension`, a leading dot counts: '.png' has the extension 'png'.
    """
    return F.lower(F.regexp_extract(_col(name), r"\.([^.]*)$", 1))


def slash_count(c) -> Column:
    c = _col(c)
    return F.length(c) - F.length(F.regexp_replace(c, "/", ""))


def depth(rel_path) -> Column:
    """Number of '/' in a relative path after removing one trailing '/'."""
    r = _col(rel_path)
    return slash_count(F.regexp_replace(r, "/$", "")).cast("int")


def has_image_extension(name) -> Column:
    return image_extension(name).isin(*IMAGE_EXTENSIONS)
