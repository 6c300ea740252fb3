"""Column expressions that detect and classify PII mentions and normalize them for entity matching."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.llm.frames import binary_search

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Order matters: if several patterns match at the same position, the first takes precedence.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "iban": r"[A-Z]{2}\d{2}(?=(?: ?[A-Z\d]){11}) ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){1,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?=[\d+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d){7,12}",
}
DIGIT_KINDS = ("card", "ssn", "phone")

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender.
GIVEN_NAMES: GivenNames = {
    (
        "latin",
        "female",
    ): """Alice Anna Camille Carmen Claire Elena Elizabeth Emma Hannah Isabel Jane Jennifer Julia
        Laura Linda Lucía Maria Marie Mary Olivia Sabine Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andreas Antonio Carlos Daniel David François Hans Jacques James Javier John José Juan
        Klaus Louis Michael Miguel Paul Peter Pierre Richard Robert Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Ειρήνη Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics in English, German, French, Spanish and Russian.
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra)\.?|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа"
# Surname particles in German, Dutch and the Romance languages.
_PARTICLE = "von|van|der|den|de|del|du|da|di|la|le"

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_NAME = r"\p{Lu}\p{Ll}{1,40}+(?:\p{Lu}\p{Ll}{1,40}+)?"
_NAME_PART = rf"(?:(?:\p{{Lu}}\.|{_PARTICLE}) ){{0,3}}(?:[OdD]['’])?{_NAME}"

# Matches a candidate mention: any PII pattern or a capitalised word.
CANDIDATE_PATTERN = f"{_START}(?:{'|'.join(PII_PATTERNS.values())}|{_NAME}){_END}"


def extract_candidates(text: Column) -> Column:
    """Extract all matches of ``CANDIDATE_PATTERN`` from the text, in order."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)


def extract_name_words(text: Column, given_names: GivenNames) -> Column:
    """Extract the distinct capitalised words of person names in the text, in ascending order.

    A name follows a title or starts with a known given name, and may include initials and particles.
    """
    prefix_pattern = f"(?:(?:{_TITLE}) ){{1,3}}|(?={_build_given_name_pattern(given_names)} {_NAME_PART}{_END})"
    full_name_pattern = rf"(?=\p{{Lu}}){_START}(?:{prefix_pattern})({_NAME_PART}(?:[ -]{_NAME_PART}){{0,2}}){_END}"
    full_names = F.concat_ws(
        " ", F.regexp_extract_all(text, F.lit(full_name_pattern), 1)
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(full_names, F.lit(_NAME), 0))
    )


def is_pii_mention(candidate: Column, name_words_col: str) -> Column:
    """Check whether a candidate is PII, given the column holding :func:`extract_name_words` for its text.

    Name words match anywhere in the text, so a later standalone surname still refers to the same person.
    """
    return ~candidate.rlike(f"^{_NAME}$") | F.isnotnull(
        binary_search(name_words_col, candidate)
    )


def classify_mention(mention: Column, given_names: GivenNames) -> Column:
    """Return the matching ``PII_PATTERNS`` key, ``given_name`` for a known given name, or ``name`` otherwise."""
    pattern_matches = [
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PII_PATTERNS.items()
    ]
    return F.coalesce(
        *pattern_matches,
        F.when(is_given_name(mention, given_names), "given_name"),
        F.lit("name"),
    )


def is_given_name(word: Column, given_names: GivenNames) -> Column:
    """Check whether a word is a known given name, ignoring case."""
    return word.rlike(f"(?iu)^{_build_given_name_pattern(given_names)}$")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Normalize a mention's case and formatting. Phone numbers keep the last ten digits after the country code."""
    digits = F.regexp_replace(mention, r"^\+\d{1,3}(?=\D)|\D", "")
    return (
        F.when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind.isin(*DIGIT_KINDS), digits)
        .otherwise(F.lower(F.translate(mention, " ", "")))
    )


def _build_given_name_pattern(given_names: GivenNames) -> str:
    return f"(?:{'|'.join(name for names in given_names.values() for name in names)})"
