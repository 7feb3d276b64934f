"""Text expressions: title case, masks, pattern tests.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# one '@', something before it, a dot somewhere after it
EMAIL_SHAPE = r"^[^@]*[^@\s][^@]*@[^@]*\.[^@]*$"
# exactly one '@' with a '.' in the part after it
ONE_AT_DOT_AFTER = r"^[^@]*@[^@]*\.[^@]*$"
LETTER = r"\p{L}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest.

    Letters are Unicode letters; everything else, spaces included, is kept.
    Works character by character with a higher-order function, so it stays
    in the JVM (no Python UDF).
    """
    chars = F.split(_col(c), "")
    fixed = F.transform(chars, lambda ch, i: F.when(
        ~ch.rlike(LETTER), ch).when(
        (i == 0) | ~F.coalesce(F.get(chars, i - 1).rlike(LETTER), F.lit(False)), F.upper(ch)
    ).otherwise(F.lower(ch)))
    return F.when(_col(c).isNull(), None).when(_col(c) == "", F.lit("")).otherwise(F.array_join(fixed, ""))


def digits_only(c) -> Column:
    return F.regexp_replace(_col(c), "[^0-9]", "")


def mask_email(c) -> Column:
    """First character, '***', then '@' and the domain; '***' unless exactly one '@'; NULL stays NULL."""
    t = F.trim(_col(c))
    one_at = F.size(F.split(t, "@")) == 2
    return (F.when(t.isNull(), None)
            .when(one_at, F.concat(F.substring(t, 1, 1), F.lit("***@"), F.substring_index(t, "@", -1)))
            .otherwise(F.lit("***")))


def mask_phone(c) -> Column:
    """Every digit but the last three replaced by 'X'; other characters kept."""
    return F.regexp_replace(_col(c), r"[0-9](?=(?:[^0-9]*[0-9]){3})", "X")


def salted_sha256(c, salt: str) -> Column:
    """Lower-case hex SHA-256 of salt followed by the value; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(salt), _col(c)), 256)
