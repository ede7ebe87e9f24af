"""Replace personal data by pseudonyms of the same format, with a keyed Feistel permutation.

A value is taken apart into digits of mixed bases, such that every combination of digits is a valid
value. A Feistel network permutes these combinations (Black and Rogaway, 2002). So equal values get
equal pseudonyms in all documents, different values never collide, checksums and calendars still hold,
and whoever has the key can undo it. No table of values is kept and nothing is shuffled.

Everything here is built from DataFrame functions. The key is therefore a literal in the query plan:
guard event logs as you guard the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.expressions import let, with_struct_fields
from shelfwise.llm.personal_formats import FORMATS, PiiFormat, interleave

FEISTEL_ROUNDS = 10


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Rewrite ``text`` and add ``replaced``, the kinds of its replaced values in order, in place of any such column.

    A text keeps its length and everything but the values, and a null text stays null. Candidates that fail
    validation, and digits inside longer runs of letters and digits, are left alone. Values that differ only
    in separators or case get the same symbols. Like any permutation, this one may map a value to itself, with
    a chance of one in the number of values of that shape. Other columns and repeated rows pass through.
    """
    return with_struct_fields(docs, _rewrite_pii(key, formats, direction=1))


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Undo ``pseudonymize`` with the same key and formats."""
    return with_struct_fields(docs, _rewrite_pii(key, formats, direction=-1))


def permute(places: Column, key: Column, direction: int = 1) -> Column:
    """The digits to which the key sends an array of (digit, base); ``direction`` -1 is the inverse.

    The even and the odd places are the two halves. Each step shifts one half by a keyed hash of the other.
    """

    def step(digits: Column, number: Column) -> Column:
        other_half = F.filter(digits, lambda _, at: (at + number) % 2 == 1)
        message = F.concat_ws(
            "|",
            key,
            *(part.cast("string") for part in (places["base"], number, other_half)),
        )

        def shift(digest: Column, digit: Column, at: Column) -> Column:
            base = places[at]["base"]
            shifted = F.pmod(
                digit + direction * F.pmod(F.xxhash64(digest, at), base), base
            )
            return F.when((at + number) % 2 == 0, shifted).otherwise(digit)

        return let(
            F.sha2(message, 256),
            lambda digest: F.transform(
                digits, lambda digit, at: shift(digest, digit, at)
            ),
        )

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::direction]), places["digit"], step
    )


def _rewrite_pii(key: str, formats: Sequence[PiiFormat], direction: int) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    text = F.col("text")
    # A value touches no letter or digit, except that a time of day may follow a date.
    candidate = rf"(?<![0-9A-Za-z])(?:{'|'.join(form.pattern for form in formats)})(?:(?![0-9A-Za-z])|(?=T\d\d:))"

    def replacement(value: Column, form: PiiFormat) -> Column:
        digits = let(
            form.encode(value),
            lambda places: permute(places, F.lit(f"{key}|{form.kind}"), direction),
        )
        pseudonym = let(digits, lambda permuted: form.decode(value, permuted))
        applies = F.when(value.rlike(rf"\A(?:{form.pattern})\z"), form.is_valid(value))
        return F.when(
            applies, F.struct(pseudonym.alias("value"), F.lit(form.kind).alias("kind"))
        )

    def outcome(value: Column) -> Column:
        unchanged = F.struct(
            value.alias("value"), F.lit(None).cast("string").alias("kind")
        )
        return F.coalesce(*(replacement(value, form) for form in formats), unchanged)

    def record(outcomes: Column) -> Column:
        new_text = F.when(
            F.size(outcomes) > 0,
            interleave(F.split(text, candidate), outcomes["value"]),
        )
        return F.struct(
            new_text.otherwise(text).alias("text"),
            F.array_compact(outcomes["kind"]).alias("replaced"),
        )

    # Every format has a digit or an @, and looking for those is far cheaper than the full pattern.
    searched = F.when(text.rlike("[0-9@]"), text).otherwise("")
    return let(
        F.transform(F.regexp_extract_all(searched, F.lit(candidate), 0), outcome),
        record,
    )
