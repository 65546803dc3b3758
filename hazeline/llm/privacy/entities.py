"""Column expressions that detect and classify PII and secrets, and normalize mentions of the same entity."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL = "email"
SECRET = "secret"
IPV4 = "ipv4"
IPV6 = "ipv6"
CARD = "card"
SSN = "ssn"
PHONE = "phone"
NAME = "name"
NUMERIC_ENTITY_TYPES = (CARD, SSN, PHONE)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Barbara Camille Carmen Claudia Elizabeth Emily Emma Gabriele Hannah Isabel Jennifer
        Jessica Julia Laura Linda Lucia Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie
        Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Andreas Antonio Carlos Charles Daniel David Francisco George Hans Jacques James Javier John
        Joseph Juan Klaus Luis Manuel Matthew Michael Miguel Paul Peter Philippe Pierre Richard Robert Stefan Thomas
        William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
# Titles that precede a name. The titles themselves are not replaced.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()

COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)"

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_IPV4_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"\p{XDigit}{1,4}+"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"

# Patterns are tried in this order. Check digits are not validated, because a mistyped card number is still sensitive.
ENTITY_PATTERNS = {
    EMAIL: r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}+",
    IPV4: rf"(?<!\d\.)(?:{_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}(?!\.?\d)",
    IPV6: rf"{_IPV6_GROUP}:(?:(?:{_IPV6_GROUP}:){{6}}|(?:{_IPV6_GROUP}:){{1,5}}:(?:{_IPV6_GROUP}:){{0,4}}){_IPV6_GROUP}{_END}",
    CARD: r"(?<!\d\.)\d{4}(?:\d{9,15}+|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\p{L}{0,64}+\d)",
    SSN: r"\d{3}-\d\d-\d{4}(?!\d)",
    PHONE: r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14})(?!\d)",
}
# A secret is a long value assigned to a credential-like name, a long quoted hex string, or a key with a known prefix.
_ASSIGNED_SECRET_PATTERN = (
    r"""(?<=(?i:token|secret|password|key)["']?\s?[=:]\s?["']?)[\w+/-]{20,}+"""
)
_QUOTED_HEX_PATTERN = r'(?<=")\p{XDigit}{32,128}+(?=")'
_SECRET_PATTERN = rf"(?=[\w+/-]{{20}})(?:{_ASSIGNED_SECRET_PATTERN}|{_QUOTED_HEX_PATTERN}|AKIA[0-9A-Z]{{16}}|gh[pos]_\w{{36}})"


def extract_name_words(text: Column) -> Column:
    """Return the distinct words of the person names in a text, detected by a preceding title or a known given name."""
    titles = "|".join(TITLES)
    given_names = "|".join(chain(*GIVEN_NAMES.values()))
    prefix_pattern = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}(?:(?:(?:{titles})\.? ){{1,3}}|(?=(?:{given_names}) ))"
    names = F.regexp_extract_all(
        text,
        F.lit(
            rf"{prefix_pattern}({_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{0,2}}){_END}"
        ),
        1,
    )
    return F.array_distinct(
        F.flatten(F.transform(names, lambda name: F.split(name, "[ -]")))
    )


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex for all mentions in a text, given its :func:`extract_name_words`. Name words also match alone."""
    numeric_pattern = "|".join(
        ENTITY_PATTERNS[entity_type] for entity_type in (IPV4, *NUMERIC_ENTITY_TYPES)
    )
    static_pattern = F.lit(
        rf"{ENTITY_PATTERNS[EMAIL]}|{_SECRET_PATTERN}|{ENTITY_PATTERNS[IPV6]}|(?=[\d(+])(?:{numeric_pattern})"
    )
    alternatives = F.concat_ws(
        "|",
        static_pattern,
        F.transform(name_words, lambda word: F.concat(word, F.lit(_END))),
    )
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(")"))


def classify_mention(mention: Column) -> Column:
    patterns = {**ENTITY_PATTERNS, NAME: _CAPITALISED_WORD}
    return F.coalesce(
        *[
            F.when(mention.rlike(f"^(?:{pattern})$"), entity_type)
            for entity_type, pattern in patterns.items()
        ],
        F.lit(SECRET),
    )


def normalize_mention(mention: Column, entity_type: Column) -> Column:
    """Return the canonical form: digits without a country code for numbers, secrets as is, and lowercase otherwise."""
    digits = F.regexp_replace(mention, rf"{COUNTRY_CODE_PATTERN}|\D", "")
    return (
        F.when(entity_type.isin(*NUMERIC_ENTITY_TYPES), digits)
        .when(entity_type == SECRET, mention)
        .otherwise(F.lower(mention))
    )
