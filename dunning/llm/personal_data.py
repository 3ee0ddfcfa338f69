"""Find personal data: patterns propose spans, checksums confirm them, context adjusts.

E-mail and IP addresses, card and phone numbers are reported wherever pattern and
checksum hold.  Two weaker kinds, bank accounts (IBAN) and identity numbers, get a score:
the pattern gives a start, a valid check number adds to it, and so does a fitting word
in the ``CONTEXT`` characters before or after.  They are reported from ``THRESHOLD`` on.

Everything is built-in functions.  The patterns never try a stretch of text twice (their
repeats are possessive and start only where a match can), so that a text of one endless
word or number costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.common import read_table

CONTEXT = 40
THRESHOLD = 0.5
SPAN = "struct<start: int, rank: int, kind: string, end: int>"
#: Matches worked through at once; more than ``CONTEXT``.
BLOCK = 256

#: An address may start inside a run of name characters only right after another one.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: A whole run of 14 to 19 digits; a longer or shorter run is no card number.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])"
IDENTITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
SMALL_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
BANK_WORDS = r"(?i)\b(?:iban|account|konto|compte|cuenta|bank)\b"
#: Words that speak for another kind of number than a bank account.
PRODUCT_WORDS = r"(?i)\b(?:serial|order|batch|part no|model|sku|commit)\b"
IDENTITY_WORDS = r"(?i)\b(?:ssn|social security|identity|passport|ausweis|identité|identidad)\b"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check: every second digit from the right
    is doubled, and the digit sum must be a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.expr("0") + d.try_cast("int"))
    doubled = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, v * 2 - 9).otherwise(v * 2))
    return F.aggregate(doubled, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an IBAN passes its check: country and check digits moved to the end,
    letters read as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(moved, F.lit(0), lambda rest, c: F.when(c >= "A", rest * 100 + value(c))
                       .otherwise(rest * 10 + value(c)) % 97) == 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, kind: str, rank: int, pattern: str, fits, context: bool) -> Column:
    """Matches of a pattern as structs of start, rank, kind and end, in code points.

    The text between the matches gives their places.  ``fits(match, near)`` decides on
    each one.  With ``context``, ``near`` is the ``CONTEXT`` characters before the match
    and those after it, on two lines; other matches count as text there.  Both are carried
    along, as cutting them out by place would read a long text anew for every match.

    What is carried along is copied at every match, so the matches are worked through in blocks,
    each of which begins with the length and the last characters of the blocks before it.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    after = F.regexp_extract_all(text, F.lit(f"{pattern}(?=((?s:.{{0,{CONTEXT}}})))"), F.lit(1)) if context else matches
    last = lambda *parts: F.right(F.concat(*parts), F.lit(CONTEXT)) if context else F.lit("")
    total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda so_far, n: so_far + n)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        before = last(state["before"], pair["gap"])
        near = F.concat(before, F.lit("\n"), pair["after"])
        spans = F.when(fits(pair["match"], near), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), last(before, pair["match"]).alias("before"), spans.alias("spans"))

    def block_spans(blocks: Column, lengths: Column) -> Column:
        def of(block: Column, i: Column) -> Column:
            # A full block is longer than the context.
            ending = last(F.array_join(F.transform(F.slice(F.get(blocks, i - 1), -CONTEXT, CONTEXT), lambda p: F.concat(p["gap"], p["match"])), ""))
            state = F.struct(total(F.slice(lengths, F.lit(1), i)).alias("at"), F.when(i > 0, ending).otherwise("").alias("before"),
                             F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))
            return F.aggregate(block, state, add, lambda end: end["spans"])
        return F.flatten(F.transform(blocks, of))

    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, 1, F.size(matches)).alias("gap"), after.alias("after"))
    cut = lambda pairs: F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / BLOCK).cast("int")),
                                    lambda i: F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK)))
    measured = lambda blocks: F.transform(blocks, lambda block: total(F.transform(block, lambda p: F.length(p["gap"]) + F.length(p["match"]))))
    return _once(pairs, lambda pairs: _once(cut(pairs), lambda blocks: _once(measured(blocks), lambda lengths: block_spans(blocks, lengths))))


def _scored(start: float, valid: Column, near: Column, words: str, against: str | None = None) -> Column:
    score = F.lit(start) + F.when(valid, 0.4).otherwise(0.0) + F.when(near.rlike(words), 0.3).otherwise(0.0)
    return score - (F.when(near.rlike(against), 0.2).otherwise(0.0) if against else F.lit(0.0)) >= THRESHOLD


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text.

    Returns a row per input row: ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone``, ``base_spans`` (these four kinds) and ``spans`` (all kinds) as
    ``kind:start:end`` in order of place.  A null text counts as empty and has none.
    Kinds are searched apart, so that spans of different kinds may overlap.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    length = lambda m, low, high: F.length(_digits(m)).between(low, high)
    kinds = {
        "email": (EMAIL, text.contains("@"), lambda m, _: F.lit(True)),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]"), lambda m, _: m.rlike(SMALL_PARTS)),
        "card": (CARD, text.rlike(r"[0-9]"), lambda m, _: luhn_valid(_digits(m))),
        "phone": (PHONE, text.contains("+"), lambda m, _: length(m, 10, 15)),
        "iban": (IBAN, text.rlike(r"[A-Z]{2}[0-9]{2}"), lambda m, near: _scored(0.1, mod97_valid(m), near, BANK_WORDS, PRODUCT_WORDS)),
        "identity": (IDENTITY, text.rlike(r"[0-9]-[0-9]"), lambda m, near: _scored(0.3, F.lit(False), near, IDENTITY_WORDS)),
    }
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).select("doc_id", *[
        F.when(possible, _spans(text, kind, rank, pattern, fits, kind in ("iban", "identity"))).otherwise(none).alias(kind)
        for rank, (kind, (pattern, possible, fits)) in enumerate(kinds.items())])
    base = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        _joined(F.array_sort(F.concat(*base))).alias("base_spans"),
        _joined(F.array_sort(F.concat(*kinds))).alias("spans"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document, with a digest of the four base kinds."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
