"""Personal data in text: patterns propose, checksums confirm, context weighs.

Everything is built from column functions.  A text is cut by a kind's pattern
into the matches and the gaps between them.  The gaps give the positions of
the matches and hold the words around them, and they allow to put the text
together again with the findings masked.

The patterns are written so that Java's matcher needs neither recursion nor a
new scan for each start: repeats that cannot give back are possessive, and a
match begins where its run of characters begins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
ACCEPTED = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _address(match: Column) -> Column:
    """Whether every part of a dotted address is at most 255."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _luhn(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _mod97(match: Column) -> Column:
    """ISO 7064: moved to the end and read as digits, the number leaves 1 over 97."""
    plain = F.upper(F.regexp_replace(match, " ", ""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda acc, c: F.when(c == "", acc).otherwise((acc * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97),
    )
    return F.length(plain).between(15, 34) & (rest == 1)


def _social(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _random(match: Column) -> Column:
    """Digits among letters, as generated secrets have them."""
    return match.rlike("[A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]")


@dataclass(frozen=True)
class Kind:
    """What to look for.

    ``score`` holds for a match that passes ``confirm``; a context word nearby
    adds ``0.4``.  From ``ACCEPTED`` on, a match is personal data.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None = None
    score: float = 1.0
    context: str = ""
    needs: str = ""


EMAIL = Kind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    needs="@",
)
IP = Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", _address, needs=".")
CARD = Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn)
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, needs="+")
IBAN = Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _mod97, 0.9, "iban|account|konto|compte|cuenta")
SOCIAL = Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _social, 0.3, "ssn|social|security|insured", needs="-")
SECRET = Kind(
    "secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", _random, 0.2, r"\w*(?:tokens?|secrets?|passwords?|passwd|keys?|credentials?)",
)
KINDS = (EMAIL, IP, CARD, PHONE, IBAN, SOCIAL, SECRET)


def proposals(text: Column, kind: Kind) -> Column:
    """Array of gap, match and score; the last entry holds the text after all matches."""
    pattern = F.lit(kind.pattern)
    gaps = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    context = F.lit(0.0)

    def judged(gap: Column, match: Column, after: Column) -> Column:
        confirmed = kind.confirm(match) if kind.confirm else match.isNotNull()
        score = F.lit(kind.score)
        if kind.context:
            around = F.concat(F.right(gap, F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(after, F.lit(CONTEXT_CHARS)))
            score = score + F.when(around.rlike(rf"(?i)\b(?:{kind.context})\b"), 0.4).otherwise(0.0)
        return F.when(match.isNotNull() & confirmed, F.least(score, F.lit(1.0))).otherwise(0.0)

    rows = F.arrays_zip(
        gaps.alias("gap"), matches.alias("match"), F.slice(gaps, 2, F.size(gaps)).alias("after")
    )
    found = F.transform(
        rows,
        lambda r: F.struct(
            r["gap"].alias("gap"), r["match"].alias("match"),
            judged(r["gap"], r["match"], F.coalesce(r["after"], F.lit(""))).alias("score"),
        ),
    )
    none = F.array(F.struct(text.alias("gap"), F.lit(None).cast("string").alias("match"), F.lit(0.0).alias("score")))
    return F.when(text.contains(kind.needs), found).otherwise(none) if kind.needs else found


def find_personal_data(
    documents: DataFrame, kinds: tuple[Kind, ...] = KINDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: id and ``spans``, an array of start, kind number, kind, end and score.

    Positions are code points from 0, the end exclusive.  Spans are sorted by
    start, then by the order of ``kinds``.  Matches of one kind do not overlap;
    spans of different kinds may.  A null text has none.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def cut(number: int, kind: Kind) -> Column:
        """The kind's matches with the sizes that give their positions."""
        sized = F.transform(
            proposals(content, kind),
            lambda p, i: F.struct(
                F.lit(number).alias("kind"), i.alias("i"), F.length(p["gap"]).alias("gap"),
                F.length(p["match"]).alias("match"), p["score"].alias("score"),
            ),
        )
        return F.filter(sized, lambda p: p["match"].isNotNull())

    rows = documents.select(
        F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("_row"),
        F.concat(*[cut(n, kind) for n, kind in enumerate(kinds)]).alias("_cut"),
    ).select("doc_id", "_row", F.explode_outer("_cut").alias("_m"))
    # One shuffle of the findings by row serves the positions and the lists.
    before = Window.partitionBy("_row", "_m.kind").orderBy("_m.i")
    end = F.sum(F.col("_m.gap") + F.col("_m.match")).over(before)
    name = F.element_at(F.array(*[F.lit(k.name) for k in kinds]), F.col("_m.kind") + 1)
    span = F.when(
        F.col("_m.score") >= ACCEPTED,
        F.struct(
            (end - F.col("_m.match")).alias("start"), F.col("_m.kind").alias("order"), name.alias("kind"),
            end.alias("end"), F.col("_m.score").alias("score"),
        ),
    )
    return (
        rows.repartition("_row").select("doc_id", "_row", span.alias("_span"))
        .groupBy("_row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list("_span")).alias("spans"))
        .drop("_row")
    )


def mask_personal_data(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS, text: str = "text") -> DataFrame:
    """The rows with each finding in the text replaced by its kind in brackets.

    Kinds are masked one after the other; null texts stay null.
    """
    for kind in kinds:
        parts = F.transform(
            proposals(F.col(text), kind),
            lambda p: F.concat(
                p["gap"],
                F.when(p["score"] >= ACCEPTED, f"[{kind.name}]").otherwise(F.coalesce(p["match"], F.lit(""))),
            ),
        )
        documents = documents.withColumn(text, F.array_join(parts, ""))
    return documents
