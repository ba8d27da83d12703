"""Column expressions for inventory names.

Cluster names are ``BASE`` or ``BASE-suffix``; host names arrive as full
domain names, short names or upper-case variants depending on the system
that reported them.  Everything here is a native Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sites whose two-letter prefix is reported as its own location; every
# other prefix is grouped under "other".
DEFAULT_SITES = ("KC", "LS")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_base(name: Column | str, sep: str = "-") -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_col(name), sep, 1)


def split_suffix(name: Column | str, sep: str = "-") -> Column:
    """Text after the first ``sep``: NULL with no separator, '' after a final one."""
    c = _col(name)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, pos + len(sep), 1 << 30))


def with_split_name(df, name_col: str, base: str = "cluster_base",
                    suffix: str = "cluster_suffix", sep: str = "-"):
    """Add base and suffix columns split at the first ``sep`` of ``name_col``."""
    return df.withColumns({base: split_base(name_col, sep),
                           suffix: split_suffix(name_col, sep)})


def short_hostname(name: Column | str) -> Column:
    """Lower-cased host name cut before its first '.'; NULL stays NULL."""
    return F.substring_index(F.lower(_col(name)), ".", 1)


def name_prefix(name: Column | str, n: int = 2) -> Column:
    """First ``n`` characters of a name."""
    return F.substring(_col(name), 1, n)


def site_bucket(base: Column | str, sites=DEFAULT_SITES) -> Column:
    """Location of a cluster: its two-letter prefix when that is a known site,
    else 'other' (a NULL name included). Case-sensitive."""
    prefix = name_prefix(base, 2)
    return F.when(prefix.isin(list(sites)), prefix).otherwise(F.lit("other"))


def joined_name(base: Column | str, suffix: Column | str, sep: str = "-") -> Column:
    """Inverse of the split: base, plus ``sep`` and suffix when a suffix exists."""
    b, s = _col(base), _col(suffix)
    return F.when(s.isNull(), b).otherwise(F.concat(b, F.lit(sep), s))
