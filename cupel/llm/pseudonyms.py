"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A pseudonym is a keyed permutation of the value, so it is consistent across documents and runs and
distinct values never collide. No lookup table or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.errors import ConfigError
from cupel.functions.columns import bind_once, prevent_pushdown
from cupel.llm.feistel import permute
from cupel.llm.groups import unique_column_name
from cupel.llm.personal_formats import (
    PII_PREFILTER_PATTERN,
    PiiFormat,
    extract_matches,
    build_pii_formats,
    replace_matches,
)

# A match must not be part of a longer word or dotted number, but a date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z\d])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"


def pseudonymize(docs_df: DataFrame, key: str, *, day_first: bool = False) -> DataFrame:
    """Pseudonymize the PII in each row's ``text`` and list each value's kind in ``replaced``.

    ========  ================================  ========================================
    Kind      Detected when                     Preserved, besides length and separators
    ========  ================================  ========================================
    card      its Luhn digit is valid           first digit and Luhn validity
    iban      its check digits are valid        letters and check digit validity
    ssn       it follows the issuance rules     validity under those rules
    ipv4      each octet is at most 255         digit count of each octet
    ipv6      its first group has 4 hex digits  first group and letter positions
    mac       it has six colon-separated pairs  letter positions
    phone     it is North American or has a +   leading digits of the country code
    date      it is a date from 1900 to 2099    date format (month names may differ)
    email     it has a domain                   domain and non-ASCII letters
    secret    assigned to a credential name     that name, or the access key prefix
    ========  ================================  ========================================

    ``day_first`` controls how ``01/02/2024`` is parsed. As with any permutation, a value maps to
    itself with probability 1/N, where N is the number of values in its format. Null text stays null
    and gets an empty list. Rows are processed independently and other columns are preserved, except
    that an existing ``replaced`` column is overwritten.

    Anyone with the key can ``depseudonymize`` the values. An equally sensitive digest of the key
    appears in query plans; set ``spark.sql.redaction.string.regex`` to ``key:[0-9a-f]+``.
    """
    return _replace_pii(docs_df, key, build_pii_formats(day_first), inverse=False)


def depseudonymize(
    docs_df: DataFrame, key: str, *, day_first: bool = False
) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _replace_pii(docs_df, key, build_pii_formats(day_first), inverse=True)


def _replace_pii(
    docs_df: DataFrame, key: str, formats: list[PiiFormat], *, inverse: bool
) -> DataFrame:
    if not key:
        raise ConfigError("pseudonyms need a key")
    key_digest = F.lit(f"key:{sha256(key.encode()).hexdigest()}")
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    kinds = F.lit([fmt.kind for fmt in formats])
    text = F.col("text")
    matches_col = unique_column_name(docs_df, "x")

    def build_replacement(match: Column) -> Column:
        kind_key = F.concat(key_digest, kinds[match["format"]])
        values = match["places"]["value"]
        permuted = permute(values, match["places"]["radix"], kind_key, inverse=inverse)

        def decode(digits: Column) -> Column:
            return _dispatch_by_format(
                formats, match["format"], lambda fmt: fmt.written(match["text"], digits)
            )

        return F.when(match["places"].isNull(), match["text"]).otherwise(
            bind_once(permuted, decode)
        )

    candidates = F.when(
        text.rlike(PII_PREFILTER_PATTERN), extract_matches(text, pattern)
    ).otherwise(F.array())
    parsed_df = docs_df.withColumn(
        matches_col,
        prevent_pushdown(F.transform(candidates, _make_candidate_parser(formats))),
    )
    valid_matches = F.filter(matches_col, lambda match: match["places"].isNotNull())
    new_text = replace_matches(
        text, pattern, F.transform(matches_col, build_replacement)
    )
    updated_columns = {
        "text": F.when(F.size(valid_matches) > 0, new_text).otherwise(text),
        "replaced": F.transform(valid_matches, lambda match: kinds[match["format"]]),
    }
    return parsed_df.withColumns(updated_columns).drop(matches_col)


def _make_candidate_parser(formats: list[PiiFormat]) -> Callable[[Column], Column]:
    """Build a parser returning a candidate's ``text``, ``format`` index and digits (``places``)."""

    def parse(candidate: Column) -> Column:
        def build_match(format_index: Column) -> Column:
            digits = _dispatch_by_format(
                formats, format_index, lambda fmt: fmt.places(candidate)
            )
            return F.struct(
                candidate.alias("text"),
                format_index.alias("format"),
                digits.alias("places"),
            )

        matching_indices = [
            F.when(candidate.rlike(f"^(?:{fmt.pattern})$"), i)
            for i, fmt in enumerate(formats)
        ]
        return bind_once(F.coalesce(*matching_indices), build_match)

    return parse


def _dispatch_by_format(
    formats: list[PiiFormat],
    format_index: Column,
    build_expr: Callable[[PiiFormat], Column],
) -> Column:
    return F.coalesce(
        *[F.when(format_index == i, build_expr(fmt)) for i, fmt in enumerate(formats)]
    )
