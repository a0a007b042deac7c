"""Personal data in texts: patterns, checksums and nearby context words.

A regular expression proposes the spans of each kind. A validator then
confirms or drops them: number ranges for network addresses, the Luhn
checksum for payment cards, digit counts for phones and the mod-97 checksum
for bank accounts. Words just before a span, or before the list that it stands
in, raise its score, and kinds that are ambiguous by themselves are reported
only where such words stand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.llm.tables import full_text
from fleetstats.sources.tables import read_table


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` finds the spans, leftmost first and without overlap; ``hint``
    is a cheaper pattern found in every text that has such a span. ``score``
    is what a confirmed span counts by itself; a word of ``context`` shortly
    before it, or before the list of such spans that it continues, adds
    ``CONTEXT_BONUS``. A pattern with ``head`` matches only that
    many characters and looks ahead for the whole span, its group 1, so a span
    that fails its checks hides no other one that starts inside it.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    head: int = 0


CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5

#: Countries by the length of their bank account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                 for length, countries in IBAN_COUNTRIES.items())

# Possessive quantifiers and the start conditions keep matching linear on long
# runs of digits or letters. They change no match: what may follow a run is
# never a character of the run, so a later start inside it cannot succeed.
KINDS = (
    Kind("email",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.8, "email|e-mail|mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         r"[0-9]\.[0-9]", 0.6, "ip|address|host|server"),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
         r"[0-9]", 0.7, "card|visa|mastercard|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         r"\+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=((?:{_IBAN})(?![A-Za-z0-9])))[A-Z]{{2}}[0-9]{{2}}",
         r"[A-Z]{2}[0-9]{2}", 0.7, "iban|account|bank", head=4),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         r"[0-9]-[0-9]", 0.3, "ssn|social security|national id|tax id"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def luhn_valid(digits: Column) -> Column:
    """Whether a text of at most 20 digits passes the Luhn checksum."""
    padded = F.lpad(digits, 20, "0")

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(padded, place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, digit).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number of capitals and digits leaves 1 modulo 97."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)),
                      F.substring(account, 1, 4))

    def take(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), take) == 1


def _confirmed(kind: Column, value: Column) -> Column:
    """Whether the checks of its kind accept a proposed span."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(13, 19), luhn_valid(digits))
              .otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "iban", mod97_valid(F.replace(value, F.lit(" "), F.lit(""))))
        .otherwise(True))


def _proposed(number: int, kind: Kind, text: Column) -> Column:
    """The matches of one kind, each with the text length since the last one.

    ``word`` is how far before the match the last context word since then
    starts, null if none does within ``CONTEXT_CHARS``.
    """
    word = rf"\b(?:{kind.context})\b"
    last_word = F.lit(rf"(?is){word}(?!.*{word}).*")
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0))
    pieces = F.zip_with(
        F.split(text, kind.pattern, -1), matches,
        lambda gap, value: F.struct(
            F.lit(number).alias("kind"), F.length(gap).alias("gap"), value.alias("value"),
            (F.lit(kind.head) if kind.head else F.length(value)).alias("matched"),
            F.length(F.regexp_substr(F.right(gap, F.lit(CONTEXT_CHARS)), last_word)).alias("word")))
    # The text after the last match has no match of its own.
    return F.when(text.rlike(kind.hint), F.filter(pieces, lambda p: p["value"].isNotNull())
                  ).otherwise(F.array())


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All confirmed spans of personal data of every row.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    (kind, start, end, score) in the order of ``KINDS`` and then by start.
    ``kind`` is the position in ``KINDS``; positions in the text count code
    points from 0, the end exclusive. Null and empty texts have no spans,
    repeated rows and null ids are each reported, an empty table gives an
    empty result and other columns are not read.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        full_text(text_col).alias("text"))
    pieces = rows.select("row", "doc_id", F.posexplode_outer(F.concat(
        *[_proposed(i, kind, F.col("text")) for i, kind in enumerate(KINDS)])).alias("no", "p"))
    # Gaps and matches make up the text, so their lengths add up to positions.
    before = Window.partitionBy("row", "p.kind").orderBy("no")
    names = F.array(*[F.lit(k.name) for k in KINDS])
    scores = F.array(*[F.lit(k.score) for k in KINDS])
    number = F.col("p.kind") + 1
    placed = (
        pieces
        .withColumn("start", F.sum(F.col("p.gap") + F.col("p.matched")).over(before)
                    - F.col("p.matched"))
        .withColumn("end", F.col("start") + F.length("p.value"))
        .withColumn("valid", F.col("p").isNotNull()
                    & _confirmed(F.element_at(names, number), F.col("p.value")))
        .withColumn("word_at", F.max(F.col("start") - F.col("p.word")).over(before))
        .withColumn("last_end", F.max(F.when(F.col("valid"), F.col("end"))).over(
            before.rowsBetween(Window.unboundedPreceding, -1))))
    # A list goes on while the next span starts within the context of the last
    # one; a word before any span of a list counts for all that follow in it.
    named = F.col("start") - F.col("word_at") <= CONTEXT_CHARS
    begins = F.coalesce(F.col("start") - F.col("last_end") > CONTEXT_CHARS, F.lit(True))
    last_named = F.max(F.when(F.col("valid") & named, F.col("no"))).over(before)
    last_begun = F.max(F.when(F.col("valid") & begins, F.col("no"))).over(before)
    scored = placed.withColumn("score", F.least(F.lit(1.0), F.element_at(scores, number) + F.when(
        last_named >= last_begun, CONTEXT_BONUS).otherwise(0.0)))
    good = F.col("valid") & (F.col("score") >= LEAST_SCORE)
    span = F.struct(F.col("p.kind").alias("kind"), "start", "end", "score")
    return scored.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.when(good, span))).alias("spans")).drop("row")


def pii_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    names = F.array(*[F.lit(k.name) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def of_kind(name: str) -> Column:
        number = [k.name for k in KINDS].index(name)
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    return find_pii(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *[of_kind(name).alias(f"n_{name}") for name in BASE_KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))), 256)
        .alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
