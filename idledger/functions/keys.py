"""Request keys: which identifiers are sendable, and in what form.

The mapping service takes emails as stored and phones in international form.
Nothing here trims, case-folds or normalises: the service does that, so two
spellings of one address stay two keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL = "EMAIL"
PHONE = "PHONE"

# Email shape accepted for sending: local part, '@', domain with a dot and a
# letters-only top-level part of two or more.  Anchored with \A and \z so that a
# trailing newline does not pass (Java's '$' would accept one).
EMAIL_PATTERN = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{2,}\z"

# International (E.164) phone form: '+', a digit 1-9, then 1 to 14 digits.
E164_PATTERN = r"\A\+[1-9][0-9]{1,14}\z"

# Placeholder written into both mapping columns of a row that is not mapped yet.
PENDING = "PENDING"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_email(c: Column | str) -> Column:
    """True when the whole text has the sendable email shape (NULL stays NULL)."""
    return _c(c).rlike(EMAIL_PATTERN)


def phone_key(c: Column | str) -> Column:
    """Phone as sent: unchanged when it holds a '+' anywhere, else '+' prefixed."""
    c = _c(c)
    return F.when(F.instr(c, "+") > 0, c).otherwise(F.concat(F.lit("+"), c))


def is_e164(c: Column | str) -> Column:
    return _c(c).rlike(E164_PATTERN)


def request_key(src_typ: Column | str, src_data: Column | str) -> Column:
    """The key a ledger row is matched on: the email itself, or the phone as sent.

    Any other type keeps its raw value, so it can still meet an exact answer.
    """
    t, d = _c(src_typ), _c(src_data)
    return F.when(t == F.lit(PHONE), phone_key(d)).otherwise(d)


def restore_phone(identifier: Column | str, width: int = 10) -> Column:
    """Rebuild a sent phone whose leading zeros the service dropped.

    ``d`` is the identifier without one leading '+'.  NULL unless ``d`` is all
    digits; otherwise '+' and ``d`` left-padded with zeros to ``width``.  Longer
    values are never truncated (Spark's ``lpad`` would cut them).
    """
    i = _c(identifier)
    d = F.when(F.startswith(i, F.lit("+")), F.substring(i, 2, 1 << 30)).otherwise(i)
    padded = F.when(F.length(d) < width, F.lpad(d, width, "0")).otherwise(d)
    return F.when(d.rlike(r"\A[0-9]+\z"), F.concat(F.lit("+"), padded))
