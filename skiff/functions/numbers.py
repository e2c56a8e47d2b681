"""Column expressions for parsed numbers, block weights and reproducible random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size granularity used when packing files into copy tasks: every file costs at least one block.
BLOCK_BYTES = 102400
# Default caps of a copy task: 500 files and 10 GiB.
DEFAULT_MAX_PATHS = 500
DEFAULT_MAX_BYTES = 10737418240


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def parse_long(c) -> Column:
    """The value of an optional '-' followed by ASCII digits that fits 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def parse_int(c) -> Column:
    """The value of plain ASCII digits that fits 32 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def block_weight(size, block: int = BLOCK_BYTES) -> Column:
    """Size rounded up to whole blocks; an exact multiple costs one more block."""
    return ((_col(size) / F.lit(block)).cast("long") + 1) * F.lit(block).cast("long")


def draw(seed, epoch, key, purpose) -> Column:
    """A reproducible uniform draw in [0, 1).

    The first eight hex digits of the MD5 of ``'<seed>:<epoch>:<key>:<purpose>'``,
    read as an unsigned 32-bit integer and divided by 2^32. A retried task redraws
    the same value, so shuffles and augmentations survive lost executors.
    """
    text = F.concat_ws(":", *[F.lit(str(v)) if not isinstance(v, Column) else v.cast("string")
                              for v in (seed, epoch, key, purpose)])
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("long") / F.lit(4294967296.0)


def draw_bits(seed, epoch, key, purpose) -> Column:
    """The integer behind :func:`draw` (0 .. 2^32 - 1), for exact ordering."""
    text = F.concat_ws(":", *[F.lit(str(v)) if not isinstance(v, Column) else v.cast("string")
                              for v in (seed, epoch, key, purpose)])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
