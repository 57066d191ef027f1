"""Text repair expressions: free text, barcodes and postcodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# Answers that mean "no job text" once cleaned.
NOT_APPLICABLE_TEXTS = ("NOT APPLICABLE", "N A", "NA", "NONE")


def clean_free_text(text, empty_values: Sequence[str] = NOT_APPLICABLE_TEXTS) -> Column:
    """Upper-case, hyphens to spaces, strip punctuation except '&', collapse spaces.

    Letters of any script (accented ones included) and digits are kept.
    Empty results and the given not-applicable answers become NULL.
    The function is idempotent.
    """
    t = F.upper(_c(text))
    t = F.regexp_replace(t, "-", " ")
    t = F.regexp_replace(t, r"[^\p{L}\p{Nd}\s\u00A0\u2007\u202F&]", "")
    t = F.regexp_replace(t, r"[\s\u00A0\u2007\u202F]+", " ")
    t = F.trim(t)
    return F.when((t != "") & ~t.isin(list(empty_values)), t)


def squash_upper(text) -> Column:
    """Trim, collapse runs of white space (non-breaking spaces too) and upper-case."""
    return F.upper(F.trim(F.regexp_replace(_c(text), r"[\s\u00A0\u2007\u202F]+", " ")))


def normalise_text(text) -> Column:
    """Collapse spaces, trim, upper-case and drop one final full stop."""
    t = squash_upper(text)
    return F.regexp_replace(t, r"\.$", "")


def alphanumeric_upper(text) -> Column:
    return F.upper(F.regexp_replace(_c(text), r"[^A-Za-z0-9]", ""))


# Valid sample barcode prefixes per sample type; the first is the default.
SWAB_PREFIXES = ("SWB", "SWC", "SWD", "SWE")
BLOOD_PREFIXES = ("BLD", "BLE", "BLF", "BLG")


def repair_barcode(barcode, prefixes: Sequence[str]) -> Column:
    """Repair a raw sample barcode to prefix + 8 digits.

    Trim and upper-case; the tail after the 3-letter prefix has O -> 0 and
    I -> 1; keep its trailing digits (at most 8).  An unknown prefix becomes
    ``prefixes[0]``.  NULL when there are fewer than 4 digits or only zeros.
    Digits are left-padded to 8; a first digit other than 0, 2 or 7 becomes 0.
    Repairing a repaired value changes nothing.
    """
    raw = F.upper(F.trim(_c(barcode)))
    prefix = F.substring(raw, 1, 3)
    tail = F.translate(F.substring(raw, 4, 1 << 30), "OI", "01")
    digits = F.regexp_extract(tail, r"(\d{0,8})$", 1)
    prefix_ok = F.when(prefix.isin(list(prefixes)), prefix).otherwise(F.lit(prefixes[0]))
    padded = F.lpad(digits, 8, "0")
    fixed = F.when(F.substring(padded, 1, 1).isin("0", "2", "7"), padded).otherwise(
        F.concat(F.lit("0"), F.substring(padded, 2, 7))
    )
    bad = (F.length(digits) < 4) | digits.rlike(r"^0+$")
    return F.when(raw.isNotNull() & ~bad, F.concat(prefix_ok, fixed))


def edited_flag(raw, repaired) -> Column:
    """True when the repaired value differs, false when equal, NULL when both NULL."""
    r, f = _c(raw), _c(repaired)
    return F.when(r.isNull() & f.isNull(), F.lit(None).cast("boolean")).otherwise(~r.eqNullSafe(f))


def normalise_postcode(postcode) -> Column:
    """Fixed-width postcode: outward part padded to 4, then the 3-character inward part.

    NULL for NULL input, fewer than 5 alphanumerics, or an outward part
    longer than 4.
    """
    t = alphanumeric_upper(postcode)
    n = F.length(t)
    outward = F.substring(t, 1, n - 3)
    inward = F.substring(t, -3, 3)
    ok = (n >= 5) & (n - 3 <= 4)
    return F.when(ok, F.concat(F.rpad(outward, 4, " "), inward))


def postcode_outward(postcode) -> Column:
    t = alphanumeric_upper(postcode)
    n = F.length(t)
    return F.when((n >= 5) & (n - 3 <= 4), F.substring(t, 1, n - 3))
