"""Synthetic labelled examples for training the PII detector when no annotated text is available.

Every value is randomly generated from a template, so no real personal data is used. The same formats
appear both as PII and as order numbers, checksums or release dates, distinguished only by context.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.kernels.pii_spans import CONTEXT_KEYWORDS, iban_remainder
from starsift.plans.sizing import create_local_df

EXAMPLE_SCHEMA = "text string, spans array<struct<start: int, end: int>>"

# Character set for each template placeholder. A number in braces repeats the preceding character.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_uppercase + string.digits,
}

# Templates labelled as PII unless the context indicates otherwise.
_PII_TEMPLATES = {
    "email": (
        "~{5} [at] ~{6} [dot] com",
        "~{4}.~{6}(at)~{5}(dot)org",
        "~{6}## at ~{7} dot net",
    ),
    "ip": (
        "2001:%{4}:%{4}:%{4}:%{4}:%{4}:%{4}:%{4}",
        "2a0#:%{3}:%{4}::%{2}",
        "fe80::%{4}:%{4}",
    ),
    "card": ("#{16}", "#{4} #{4} #{4} #{4}", "#{4}-#{4}-#{4}-#{4}", "3#{3} #{6} #{5}"),
    "phone": (
        "(###) ###-####",
        "+# (###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#{7}",
    ),
    "device": ("%%:%%:%%:%%:%%:%#", "%%-%%-%%-%%-%%-%#"),
    "iban": (
        "DE00#{18}",
        "GB00^{4}#{14}",
        "FR00 #{4} #{4} #{4} #{4} #{4} ###",
        "ES00#{20}",
    ),
    "national_id": ("###-##-####",),
    "secret": ("~{3}_*{35}#", "~~-*{31}#", "*{39}#"),
}

# Templates labelled as PII only when the context indicates it.
_AMBIGUOUS_TEMPLATES = {
    "card": ("#{12}", "#{13}", "#{18}"),
    "phone": ("#{7}", "#{9}", "#{10}", "#{11}", "### ### ###"),
    "birth_date": ("19##-0#-1#", "2#.0#.19##", "0#/1#/20##"),
    "national_id": ("^^#{6}A", "#{9}"),
    "secret": ("%{31}#", "%{39}#", "%{63}#", "&{19}#", "%{8}-%{4}-%{4}-%{4}-%{11}#"),
}

# Templates never labelled as PII: times, amounts, years, codes and identifiers.
_NON_PII_TEMPLATES = (
    "1#:3#:4#",
    "## ### ###",
    "###.###.###",
    "19## 19## 20##",
    "^^##^{4}#{4}",
    "~{7}_~{6}_v#",
    "~{5}-~{8}-20##",
    "^~{7}^~{8}##",
)

_KEYWORD_SEPARATORS = (" ", " ", ": ", " is ", " no. ", " = ", ' = "', '="')
_VALUE_SUFFIXES = (" ", " ", " ", ". ", ", ", "\n", '" ')


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts, each labelled with its PII ``spans``, if any."""
    rng = random.Random(seed)
    return create_local_df(
        spark, [_generate_example(rng) for _ in range(count)], EXAMPLE_SCHEMA
    )


def _fill_template(template: str, rng: random.Random) -> str:
    expanded = re.sub(r"(.)\{(\d+)\}", lambda match: match[1] * int(match[2]), template)
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in expanded)


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    templates = rng.choices(
        [_PII_TEMPLATES, _AMBIGUOUS_TEMPLATES, {"impersonal": _NON_PII_TEMPLATES}],
        [5, 4, 2],
    )[0]
    kind, template = rng.choice(
        [(kind, template) for kind in templates for template in templates[kind]]
    )
    value = _fill_template(template, rng)
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )

    can_be_non_pii = kind not in ("email", "ip", "iban") and value[0] not in "+("
    context = rng.choice([kind, None, "impersonal" if can_be_non_pii else None])
    is_pii = context != "impersonal" if context else templates is _PII_TEMPLATES
    prefix, suffix = (
        _fill_template("~{4} ~~ ~{7} "[rng.choice([0, 5, 8]) :], rng) for _ in range(2)
    )
    if context:
        prefix += rng.choice(CONTEXT_KEYWORDS[context].split()) + rng.choice(
            _KEYWORD_SEPARATORS
        )
    spans = [{"start": len(prefix), "end": len(prefix) + len(value)}] if is_pii else []
    return prefix + value + rng.choice(_VALUE_SUFFIXES) + suffix, spans
