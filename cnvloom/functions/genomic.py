"""Column expressions for genomic text: contigs, variant IDs, loci and attributes.

Everything here returns a ``Column`` built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The contigs that count as the primary assembly: chr1 to chr22, chrX and chrY.
CANONICAL_CONTIGS = [f"chr{i}" for i in range(1, 23)] + ["chrX", "chrY"]

VARIANT_TYPES = ["DEL", "DUP"]
GENOME_BUILDS = ["GRCh37", "GRCh38"]


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters removed by trimming: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def strip_chr(c: Column | str) -> Column:
    """Remove a leading 'chr' (any case) so contigs read like '7' or 'X'."""
    c = col_(c)
    return F.when(F.lower(F.substring(c, 1, 3)) == "chr", F.substring(c, 4, 1 << 30)).otherwise(c)


def normalize_chr(c: Column | str) -> Column:
    """Trim, drop a leading 'chr' in any case, upper-case the rest, prefix 'chr'."""
    return F.concat(F.lit("chr"), F.upper(strip_chr(strip_ws(c))))


def add_chr(c: Column | str) -> Column:
    """Put 'chr' in front of a contig name unless it is already there."""
    c = col_(c)
    return F.when(c.startswith("chr"), c).otherwise(F.concat(F.lit("chr"), c))


def normalize_type(c: Column | str) -> Column:
    return F.upper(strip_ws(c))


def is_canonical(c: Column | str) -> Column:
    return col_(c).isin(CANONICAL_CONTIGS)


def variant_id(chr_: Column | str = "Chr", start: Column | str = "Start",
               end: Column | str = "End", type_: Column | str = "Type") -> Column:
    """``Chr_Start_End_Type``; any null part gives null (``concat``, not ``concat_ws``)."""
    return F.concat(col_(chr_), F.lit("_"), col_(start).cast("string"), F.lit("_"),
                    col_(end).cast("string"), F.lit("_"), col_(type_))


def interval_length(start: Column | str = "Start", end: Column | str = "End") -> Column:
    return col_(end) - col_(start) + F.lit(1)


def parse_locus(c: Column | str) -> tuple[Column, Column, Column]:
    """Split hand-typed ``chr:start-end`` text into (Chr, Start, End).

    The text is trimmed, a leading 'chr' in any case dropped and thousands
    separators removed; anything that then fails to read ``C:S-E`` with whole
    numbers gives null in all three parts.
    """
    cleaned = F.regexp_replace(strip_chr(strip_ws(c)), ",", "")
    pattern = r"^([^:\s]+):(\d+)-(\d+)$"
    ok = cleaned.rlike(pattern)
    chr_ = F.when(ok, F.regexp_extract(cleaned, pattern, 1))
    start = F.when(ok, F.regexp_extract(cleaned, pattern, 2).try_cast("bigint"))
    end = F.when(ok, F.regexp_extract(cleaned, pattern, 3).try_cast("bigint"))
    ok_all = ok & start.isNotNull() & end.isNotNull()
    return (F.when(ok_all, chr_), F.when(ok_all, start), F.when(ok_all, end))


def gtf_normalized(attr: Column | str) -> Column:
    """GTF attribute text with every pair introduced by ';' and one space before each value.

    ``gene_id "A"; tag "x";`` becomes ``;gene_id "A";tag "x";``, so a key can be
    found exactly (and cheaply, without a regex per key) as ``;key "``.
    """
    spaced = F.regexp_replace(col_(attr), r'\s+"', ' "')
    return F.concat(F.lit(";"), F.regexp_replace(F.regexp_replace(spaced, r"^\s+", ""), r";\s*", ";"))


def gtf_value(norm: Column, key: str) -> Column:
    """First value of ``key`` in normalized attribute text, '' when the key is absent."""
    pos = F.instr(norm, f';{key} "')
    after = F.substring(norm, pos + F.lit(len(key) + 3), F.lit(1 << 30))
    return F.when(pos > 0, F.substring_index(after, '"', 1)).otherwise(F.lit(""))


def gtf_tag(norm: Column, tag: str) -> Column:
    """Whether a ``tag "<tag>"`` pair is present in normalized attribute text."""
    return norm.contains(f';tag "{tag}"')


def info_value(info: Column | str, key: str) -> Column:
    """Value of ``key=value`` inside a ';'-separated VCF INFO string, null if absent."""
    v = F.regexp_extract(col_(info), rf"(?:^|;){key}=([^;]*)", 1)
    has = col_(info).rlike(rf"(?:^|;){key}=")
    return F.when(has, v)


def to_double(c: Column | str) -> Column:
    """Text to double; 'NA', '' and anything else that is not a number give null."""
    return F.trim(col_(c)).try_cast("double")


def round_half_even_div(num: Column, den: int) -> Column:
    """Exact ``round_half_even(num / den)`` for non-negative integer ``num``."""
    r = num % F.lit(den)
    q = ((num - r) / F.lit(den)).cast("bigint")
    up = (r * 2 > den) | ((r * 2 == den) & (q % 2 == 1))
    return q + F.when(up, 1).otherwise(0)
