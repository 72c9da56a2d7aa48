"""PII detection rules: a regex for each entity type, and the name lists used to recognise people.

Patterns use Java regex syntax. Their quantifiers are bounded or can't backtrack, so matching takes linear time.
"""

from typing import NamedTuple

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima Giulia Hannah Ingrid "
        "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria Marie Mary Nathalie Olivia Patricia "
        "Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Andrew Antonio Bob Carlos Charles Christopher Daniel David Francisco François George Giovanni "
        "Jacques James Javier John Joseph José Juan Jürgen Klaus Lukas Manuel Matthew Michael Miguel Mohammed Nicolas "
        "Paul Peter Philippe Pierre Richard Robert Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics are preserved and indicate that the next word is a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Surname suffixes that indicate gender.
_GENDERED_SUFFIXES = "ova|ová|ska|ski|ова|ева|ина|ская|ский|ов|ев|ин|ος|ης|ου"

_SECRET_CUE = (
    r"(?i:api[_-]?key|access[_-]?key|private[_-]?key|secret(?:[_-]?key)?|token|password|passwd)"
    r"""["']? {0,3}[:=] {0,3}["']?|Bearer """
)
_QUOTED_SECRET = r"""(?<=["'])[^\s"']{8,}+(?=["'])"""
_BARE_SECRET = r"(?=[\w+/=.-]{0,64}\d)[\w+/=-]{8}[\w+/=.-]*(?<!\.)"
_VENDOR_SECRET = r"(?=[a-z_-]{0,64}+[A-Z0-9])[\w-]{16,}+"
_VENDOR_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_(?:live|test)_|sk-"
_WEB_TOKEN = r"eyJ[\w-]{8,1024}+\.[\w-]{8,}+\.[\w-]{8,}+"
_PRIVATE_KEY_HEADER = r"-----BEGIN (?:[A-Z]{1,12} )?PRIVATE KEY-----"
# A truncated key with no END line is detected by its full-length base64 lines.
_PRIVATE_KEY_BODY = r"[A-Za-z0-9+/=\s\\]{64,}+-----END|(?:(?:\s|\\[rn]){1,16}+[A-Za-z0-9+/=]{40,}+){1,256}"
_PHONE_CUE = r"(?i:t[eé]l(?:[eé](?:phone|fono?))?|phone|mobile?|fax)[.:]{1,2} {0,3}"
_AMERICAN_PHONE = r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_INTERNATIONAL_PHONE = r"\+[1-9](?:[ .()-]{0,2}\d){7,14}"
_NATIONAL_PHONE = r"\(?\d(?:[ ./()-]{0,2}\d){6,13}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_END_BOUNDARY = r"(?![A-Za-z0-9])"
_CAPITALIZED = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?(?!\p{L})"
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)


class EntityType(NamedTuple):
    """Patterns for an entity and for its non-identifying prefix (`head`) and suffix (`tail`), which are preserved."""

    pattern: str
    head: str = ""
    tail: str = ""


# If two entity types match at the same position, the one listed first takes precedence.
ENTITY_TYPES = {
    "email": EntityType(
        r"(?:[A-Za-z0-9]|(?<!\p{L})\p{L}(?<![A-Za-z]))[\p{L}\p{N}._%+-]{0,63}+"
        r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
        tail=r"\.\p{L}+",
    ),
    "secret": EntityType(
        rf"(?:{_SECRET_CUE})(?:{_QUOTED_SECRET}|{_BARE_SECRET})|(?:{_VENDOR_PREFIX}){_VENDOR_SECRET}|{_WEB_TOKEN}",
        head=rf"(?:{_SECRET_CUE})?(?:(?:{_VENDOR_PREFIX}|eyJ)(?=.{{16}}))?",
    ),
    "private_key": EntityType(
        rf"{_PRIVATE_KEY_HEADER}(?=[\s\\rn]{{0,32}}[A-Za-z0-9+/]{{16}})(?:{_PRIVATE_KEY_BODY})",
        head=_PRIVATE_KEY_HEADER,
        tail="-----END",
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4} ?\d{4}(?: ?[A-Z0-9]{4}){0,5}(?: ?\d{1,3})?"
        + _END_BOUNDARY
    ),
    "card": EntityType(
        r"(?<!\d\.)(?:\d{15,16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
        + _END_BOUNDARY
    ),
    "social_security": EntityType(r"\d{3}-\d{2}-\d{4}" + _END_BOUNDARY),
    "ipv4": EntityType(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}{_END_BOUNDARY}(?!\.\d)"),
    "ipv6": EntityType(
        rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}}){_END_BOUNDARY}"
    ),
    "phone": EntityType(
        rf"(?:(?:{_PHONE_CUE})?{_AMERICAN_PHONE}|{_PHONE_CUE}{_NATIONAL_PHONE}|{_INTERNATIONAL_PHONE}){_END_BOUNDARY}",
        head=rf"(?:{_PHONE_CUE})?(?:\+\d{{1,3}}[ .-]|\+\d|1[ .-])?",
    ),
}

# Single-word entity types, detected only if the word occurs in a `PERSON_PATTERN` match in the same text.
NAME_ENTITY_TYPES = {
    "given_name": EntityType(_GIVEN_NAME_PATTERN),
    "surname": EntityType(
        _CAPITALIZED, tail=rf"(?<=\p{{L}}{{2}})(?:{_GENDERED_SUFFIXES})"
    ),
}

START_BOUNDARY = r"(?<![A-Za-z0-9])"
PERSON_PATTERN = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})\.? |(?:{_GIVEN_NAME_PATTERN}) (?:\p{{Lu}}\. )?){{1,4}}{_CAPITALIZED}"
