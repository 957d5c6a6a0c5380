"""PII candidate detectors and the labelers that vote on each span, implemented as Spark expressions.

Patterns use Java regex syntax. The possessive quantifiers and lookbehinds do not change what matches;
they keep matching linear-time and prevent stack overflows on very long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarcast.llm.tables import let

# Gazetteers: common English, German, French and Spanish names, and stopwords that rule out a person's name.
GIVEN_NAMES = """
    alice ana andreas anna anne antonio barbara bob carlos carmen charles claire daniel david elena
    elizabeth emily emma francisco françois hans isabel jacques james jane javier jean jennifer john
    jorge josé joseph juan julia julie jürgen karen klaus laura linda lisa lucía luis lukas manuel maria
    maría marie mark martin mary michael michel miguel monika nathalie nicolas pablo patricia paul
    peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split()
SURNAMES = """
    becker bernard brown davis doe dubois dupont durand fernández fischer garcía gonzález johnson jones
    lópez martínez meyer miller moreau müller pérez petit rodríguez sánchez schmidt schneider smith
    taylor wagner weber williams wilson
""".split()
NAME_STOPWORDS = "avenue bank city company cup inc lake license ltd new san saint street the united university".split()

# Top-level domains, card issuer prefixes, country calling codes, IBAN country codes and API key prefixes.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info io eu uk de fr es it nl se ch at be ca au mx".split()
)
CARD_ISSUER_PREFIXES = "4 5[1-5] 2[2-7] 3[04-8] 6011 62 65".split()
CALLING_CODES = (
    "1 7 2[07] 3[0-469] 35[1-8] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58]".split()
)
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se".split()
API_KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Context words indicating that the following number or code is a non-personal identifier.
NON_PII_CUES = """
    article build checksum commit doi hash invoice isbn md5 order release serial sha1 sha256 sku version
""".split()

CONTEXT_CHARS = 40


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _has_valid_octets(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: octet.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"),
    )


def _passes_luhn(span: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        luhn_values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
        total = F.aggregate(luhn_values, F.lit(0), lambda acc, value: acc + value)
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(span), is_valid)


def _has_phone_length(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(10, 15)


def _is_valid_ssn(span: Column) -> Column:
    return ~span.rlike("^(?:000|666|9)|-00-|-0000")


def _passes_mod_97(span: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiDetector:
    """Extracts matches of `pattern` as candidate spans of type `kind` from texts matching the `needs` prefilter.

    If `certain` is set, a span that passes `check` is treated as PII regardless of the votes. The other
    fields configure the labelers: `usual` and `unusual` are regexes for typical and atypical formats,
    `listed` and `excluded` are regexes for gazetteer hits and exclusions, and `cues` lists the context
    words that tend to precede such a span.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    certain: bool = False
    check: Callable[[Column], Column] | None = None
    usual: str | None = None
    unusual: str | None = None
    listed: str | None = None
    excluded: str | None = None
    cues: str = ""


EMAIL_CUES = "mail email e-mail courriel correo contact kontakt write"
PHONE_CUES = "call cell fax handy mobile móvil phone portable tel telefon teléfono telephone téléphone"

DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        certain=True,
        usual=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        unusual=r"\.(?:[0-9]+|png|jpg|gif|svg)$",
        listed=rf"(?i)\.{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
        excluded="(?i)^(?:admin|info|no-?reply|postmaster|support)@",
        cues=EMAIL_CUES,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        certain=True,
        check=_has_valid_octets,
        unusual=r"^(?:[0-9]\.){3}[0-9]$|[0-9]{4}",
        excluded=r"^(?:0\.0\.0\.0|127\.0\.0\.1|8\.8\.8\.8|255\.255\.255\.[0-9]+)$",
        cues="address adresse client host ip login",
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        certain=True,
        check=_passes_luhn,
        usual=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        unusual=r"[ -][0-9]{1,3}[ -]|.{24}",
        listed=f"^{_regex_alternation(CARD_ISSUER_PREFIXES)}",
        excluded=f"^(?!{_regex_alternation(CARD_ISSUER_PREFIXES)})",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=True,
        check=_has_phone_length,
        usual=r"^\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){3,4}$",
        unusual=r"^.{0,7}$|^\+[0-9]+\.[0-9]+$",
        listed=rf"^\+{_regex_alternation(CALLING_CODES)}[ (-]",
        cues=PHONE_CUES,
    ),
    PiiDetector(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        usual=r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-",
        unusual=r"^[1-9][0-9]* [0-9]+ ",
        excluded=r"^\(?8(?:00|66|77|88)",
        cues=PHONE_CUES,
    ),
    PiiDetector(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=r"[\[(]at[\])]",
        usual="[A-Za-z]{2}$",
        listed=rf"(?i)\W{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
        cues=EMAIL_CUES,
    ),
    PiiDetector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        check=_is_valid_ssn,
        cues="security ssn taxpayer",
    ),
    PiiDetector(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        check=_passes_mod_97,
        listed=f"(?i)^{_regex_alternation(IBAN_COUNTRIES)}",
        cues="account compte cuenta iban konto",
    ),
    PiiDetector(
        "secret",
        rf"(?<![\w-])(?={_regex_alternation(API_KEY_PREFIXES)}|(?=[0-9_-]*+[A-Za-z])[A-Za-z_-]*+[0-9])[\w-]{{16,}}+",
        needs=f"[0-9]|{'|'.join(API_KEY_PREFIXES[:2])}",
        usual=r"^(?=[^A-Z]*+[A-Z])(?=[^a-z]*+[a-z])(?:[^0-9]*+[0-9]){3}|^[A-Z0-9]{20}$",
        unusual="[_-][a-z]{3,}[_-][a-z]{3,}[_-]|^[a-z]{4,}[_-][a-z]{4,}[_-]|^[A-Z]?[a-z]++[0-9]++$",
        listed=f"^{_regex_alternation(API_KEY_PREFIXES)}",
        cues="apikey bearer clave contraseña key passe passwd password passwort pwd secret token",
    ),
    PiiDetector(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Hello|Herr|Frau|Madame|Monsieur|Señora?|Mrs?|Contact)"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        needs=" ",
        unusual=r"^(\S+) \1\b",
        listed=rf"(?iU)^{_regex_alternation(GIVEN_NAMES)} | {_regex_alternation(SURNAMES)}$",
        excluded=rf"(?iU)\b{_regex_alternation(NAME_STOPWORDS)}\b|^(?!.*\b{_regex_alternation(GIVEN_NAMES + SURNAMES)}\b)",
        cues="author contact dear dr frau hello herr madame monsieur mr mrs ms name nom nombre señor señora signed",
    ),
)


def _matches_pattern(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern) if pattern else F.lit(False)


def _vote(is_negative: Column, is_positive: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _has_preceding_cue(left_context: Column, cues: list[str]) -> Column:
    """Return whether any of the last three words of `left_context` is a cue."""
    return left_context.rlike(
        rf"(?iU)(?<!\p{{L}}){_regex_alternation(cues)}(?:\W+\w+){{0,2}}\W*\z"
    )


def votes(
    detector: PiiDetector, span: Column, left_context: Column
) -> dict[str, Column]:
    """Return each labeler's vote on a span and its left context: 1 for PII, -1 for non-PII, 0 to abstain."""
    return {
        "layout": _vote(
            _matches_pattern(span, detector.unusual),
            _matches_pattern(span, detector.usual),
        ),
        "checksum": (
            F.when(detector.check(span), 1).otherwise(-1)
            if detector.check
            else F.lit(0)
        ),
        "gazetteer": _vote(
            _matches_pattern(span, detector.excluded),
            _matches_pattern(span, detector.listed),
        ),
        "context": _vote(
            _has_preceding_cue(left_context, NON_PII_CUES),
            _has_preceding_cue(left_context, detector.cues.split()),
        ),
    }


def traits(span: Column, left_context: Column) -> dict[str, Column]:
    """Return boolean features that no labeler votes on. The classifier learns their weights."""
    return {
        "long": F.length(span) >= 20,
        "has_capitals": span.rlike(r"\p{Lu}"),
        "has_separators": span.rlike("[ .-]"),
        "assigned": left_context.rlike(r"""[:=]\s*["']?\z"""),
        "quoted": left_context.rlike(r"""["'<]\z"""),
        "opens_sentence": left_context.rlike(r"(?:^|[.!?\n])\s*\z"),
    }
