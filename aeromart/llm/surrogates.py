"""Replacing personal data by keyed surrogates, with built-in functions only.

Placeholders teach a model to write placeholders. Here each entity becomes another of its kind: an
address keeps its shape and script, a name its script and gender, a card its network and a bank
account its country, both with valid check digits. The same entity gets the same surrogate throughout
the corpus, in the layout of each mention, and collision checks make sure that different entities stay
different and that no surrogate is a real entity of the corpus. Listed given names are the exception
to the latter: they trade places.

A null text stays null, and a text without mentions stays as it is and is not shuffled. Null ids and
repeated rows pass through, and an empty table gives an empty result. The mentions lie in scratch space
until the application ends, and a digest of the key shows in query plans: guard both like the corpus.
"""

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.entities import (
    CANDIDATE_PATTERN,
    DIGIT_KINDS,
    GIVEN_NAMES,
    GivenNames,
    extract_candidates,
    is_given_name,
    is_pii_mention,
    classify_mention,
    extract_name_words,
    normalize_mention,
)
from aeromart.llm.frames import left_join_sparse, row_join_key, binary_search
from aeromart.operators.frames import union_all
from aeromart.sources.scratch import materialize

# After this many collisions the format is taken to be used up, and each further attempt is longer.
ATTEMPTS_IN_FORMAT = 8

# A character becomes one from the first alphabet whose class it is in. Vowels stay vowels, so names can be said.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
}
# For other scripts, the first and last code point of their basic letters; Latin for any that is not listed.
LETTER_RANGES = {
    r"\p{IsHebrew}": (0x05D0, 0x05EA),
    r"\p{IsArabic}": (0x0627, 0x063A),
    r"\p{IsDevanagari}": (0x0915, 0x0939),
    r"\p{IsHiragana}": (0x3042, 0x3093),
    r"\p{IsKatakana}": (0x30A2, 0x30F3),
    r"\p{IsHan}": (0x4E00, 0x4EFF),
    r"\p{IsHangul}": (0xAC00, 0xACFF),
    r"\p{L}": (0x61, 0x7A),
}
# Endings that give a name's gender in Slavic, Icelandic, Romance and Greek names.
GENDERED_ENDING = "(?<=..)(?:[oe]va?|sk[ai]|dóttir|son|a|o|[ое]ва?|ина?|ская|ский|а|[οόηήαά]ς|ου|[αάηή])$"


def replace_personal_data(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """The documents with surrogates in their ``text``, and ``n_mentions``, which replaces a column of that name.

    With the same ``key`` and corpus, the result is the same. Without the key, surrogates cannot be traced back.
    ``given_names`` lists, per script and gender, the names that mark a person and stand in for each other.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    _check_given_names(given_names)
    mentions = materialize(find_mentions(docs, given_names))
    surrogates = assign_surrogates(mentions, key, given_names)
    written = mentions.join(surrogates, ["kind", "value"]).withColumn(
        "written", _format_surrogate()
    )
    in_order = written.groupBy("identity").agg(
        F.sort_array(F.collect_list(F.struct("place", "written"))).alias("all")
    )
    replacements = materialize(
        in_order.select("identity", F.col("all.place").alias("places"), "all.written")
    )

    def replaced(candidate: Column, place: Column) -> Column:
        return F.coalesce(F.get("written", binary_search("places", place)), candidate)

    packed = docs.select(F.struct("*").alias("row"), row_join_key().alias("identity"))
    text = F.col("row.text")
    n_mentions = F.coalesce(F.array_size("places"), F.lit(0))
    rewritten = _interleave(
        F.split(text, CANDIDATE_PATTERN),
        F.transform(extract_candidates(text), replaced),
    )
    row = F.col("row").withField(
        "text", F.when(n_mentions > 0, rewritten).otherwise(text)
    )
    row = row.withField("n_mentions", n_mentions)
    return (
        left_join_sparse(packed, replacements, "identity")
        .select(row.alias("row"))
        .select("row.*")
    )


def find_mentions(docs: DataFrame, given_names: GivenNames = GIVEN_NAMES) -> DataFrame:
    """Per ``identity`` of a row, each ``mention`` with its ``kind``, ``value`` and ``place`` among the candidates."""
    text, mention = F.col("text"), F.col("mention")
    named = docs.select(
        row_join_key().alias("identity"),
        text,
        extract_name_words(text, given_names).alias("names"),
    )
    personal = F.transform(
        extract_candidates(text),
        lambda candidate: F.when(is_pii_mention(candidate, "names"), candidate),
    )
    found = named.select(
        "identity", F.posexplode(personal).alias("place", "mention")
    ).filter(mention.isNotNull())
    typed = found.distinct().withColumn("kind", classify_mention(mention, given_names))
    return typed.withColumn("value", normalize_mention(mention, F.col("kind")))


def assign_surrogates(
    mentions: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """One ``surrogate`` for each distinct ``kind`` and ``value``, no two of a kind alike.

    Every entity proposes one. A proposal fails if it is real or taken, and of equal proposals that of
    the smallest value wins. The losers propose again.
    """
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())
    entities = mentions.select("kind", "value").distinct()
    assigned = [
        entities.filter("kind = 'given_name'").withColumn(
            "surrogate", _substitute_given_name(key, given_names)
        )
    ]
    pending = entities.filter("kind != 'given_name'")
    taken = [pending.withColumnRenamed("value", "surrogate")]
    for attempt in count():
        inner = F.sha2(F.concat_ws(":", secret, "kind", "value", F.lit(attempt)), 256)
        seeded = pending.withColumn("seed", F.sha2(F.concat(secret, inner), 256))
        proposals = seeded.select(
            "kind", "value", _propose_surrogate(attempt).alias("surrogate")
        )
        claims = proposals.unionByName(
            union_all(taken), allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        is_free = F.bool_and(
            F.isnotnull("value") & ~is_given_name(F.col("surrogate"), given_names)
        )
        winners = materialize(
            claims.agg(F.when(is_free, F.min("value")).alias("value")).dropna()
        )
        assigned.append(winners)
        taken.append(winners.drop("value"))
        pending = materialize(pending.join(winners, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return union_all(assigned)


def _check_given_names(given_names: GivenNames) -> None:
    """A name that is alone in its list would stay as it is, and one in two lists would share its surrogate."""
    listed = [name.lower() for names in given_names.values() for name in names]
    shortest = min(map(len, given_names.values()), default=0)
    if (
        shortest < 2
        or len(set(listed)) < len(listed)
        or not all(map(str.isalpha, listed))
    ):
        raise ValueError(
            "given names must be distinct words of letters, at least two to a list"
        )


def _substitute_given_name(key: str, given_names: GivenNames) -> Column:
    """The next name of the same script and gender, in an order that depends on the key."""
    pairs = []
    for names in given_names.values():
        ring = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{following}" for name, following in zip(ring, ring[1:] + ring[:1])
        ]
    return F.element_at(F.str_to_map(F.lit(",".join(pairs))), F.col("value"))


def _propose_surrogate(attempt: int) -> Column:
    """A surrogate for a ``value`` of some ``kind``, drawn from its ``seed``."""

    def scrambled_between(head: str, tail: str, filler: str) -> Column:
        start, middle, end = (
            F.regexp_extract("value", f"^({head})(.*?)({tail})$", part)
            for part in (1, 2, 3)
        )
        return F.concat(
            start, _randomize_characters(F.concat(F.lit(filler * extra), middle)), end
        )

    def octet(old: Column, place: Column) -> Column:
        digits = F.length(old) if 2 * attempt < ATTEMPTS_IN_FORMAT else F.lit(0)
        first = F.get(F.lit([1, 1, 10, 100]), digits)
        last = F.get(F.lit([254, 9, 99, 254]), digits)
        return (first + _draw_index(place, last - first + 1)).cast("string")

    extra = max(attempt + 1 - ATTEMPTS_IN_FORMAT, 0)
    proposals = {
        "email": scrambled_between("", r"\.[^.]+", "x"),
        "ip": F.array_join(
            F.transform(F.split(F.concat("value", F.lit(".0" * extra)), r"\."), octet),
            ".",
        ),
        "iban": _with_iban_check_digits(scrambled_between("....", "", "0")),
        "card": _with_luhn_check_digit(scrambled_between("..", ".", "0")),
        "ssn": F.concat(
            _draw_character("1234578", F.lit(-1)),
            F.substring(scrambled_between(".", "", "0"), 2, 99),
        ),
        "phone": scrambled_between("0?.", "", "0"),
        "name": scrambled_between("", f"{GENDERED_ENDING}|", "xa"),
    }
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, proposal)
            for kind, proposal in proposals.items()
        )
    )


def _randomize_characters(value: Column) -> Column:
    ranges = {
        kind: "".join(map(chr, range(first, last + 1)))
        for kind, (first, last) in LETTER_RANGES.items()
    }

    def replaced(old: Column, place: Column) -> Column:
        choices = (
            F.when(old.rlike(kind), alphabet)
            for kind, alphabet in (ALPHABETS | ranges).items()
        )
        return _draw_character(F.coalesce(*choices, old), place)

    return F.concat_ws(
        "", F.transform(F.regexp_extract_all(value, F.lit("."), 0), replaced)
    )


def _with_luhn_check_digit(number: Column) -> Column:
    """The number with its last digit set so that it passes the Luhn test."""

    def weighted(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    body = F.regexp_replace(number, ".$", "")
    total = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), weighted),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    """The account number with the two digits after its country set so that it passes the modulo 97 test."""

    def appended(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.split(F.regexp_replace(iban, "^(..)..(.*)", r"$2$1\00"), "")
    return F.overlay(
        iban, F.format_string("%02d", 98 - F.aggregate(rotated, F.lit(0), appended)), 3
    )


def _draw_index(place: Column, choices: Column) -> Column:
    return F.pmod(F.xxhash64(place, "seed"), choices).cast("int")


def _draw_character(alphabet: Column | str, place: Column) -> Column:
    return F.substr(
        F.lit(alphabet), _draw_index(place, F.length(F.lit(alphabet))) + 1, F.lit(1)
    )


def _format_surrogate() -> Column:
    """The ``surrogate`` with the separators or the capitals of a ``mention``."""
    digits = F.regexp_replace("mention", r"\D", "")
    new_digits = F.concat(
        F.left(digits, F.length(digits) - F.length("value")), "surrogate"
    )
    cased = F.zip_with(
        F.split("surrogate", ""),
        F.split("mention", ""),
        lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    separated = _interleave(F.split("mention", r"\d"), F.split(new_digits, ""))
    spaced = _interleave(F.split("mention", r"\S"), F.split(F.upper("surrogate"), ""))
    kind = F.col("kind")
    return (
        F.when(kind.isin(*DIGIT_KINDS), separated)
        .when(kind == "iban", spaced)
        .otherwise(F.concat_ws("", cased))
    )


def _interleave(gaps: Column, fillings: Column) -> Column:
    return F.concat_ws(
        "",
        F.zip_with(gaps, fillings, lambda gap, filling: F.concat_ws("", gap, filling)),
    )
