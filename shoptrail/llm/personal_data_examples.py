"""Synthetic training data for the PII tagger, for teams that have no labelled data yet.

All names, numbers and secrets are fake. Sentence templates provide the context cues and are padded
with random words, so the tagger learns that an unknown word, capitalised or not, does not imply PII.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.personal_data import SPANS_SCHEMA
from shoptrail.sources.frames import create_small_dataframe

# Each placeholder is replaced with a value generated from one of its FORMATS.
SENTENCE_TEMPLATES = (
    "My name is {name}.",
    "Name: {name}",
    "Dear {name},",
    "Please ask Mr. {name} about it.",
    "We wrote to Mrs. {name} today.",
    "Ms. {name} and Dr. {name} were there.",
    "Signed, {name}",
    "Kind regards, {name}",
    "The customer {name} lives at {address}.",
    "Ship it to {address}",
    "Address: {address}",
    "Write to {email} for help.",
    "E-mail: {email}",
    "Call {phone} after noon.",
    "Phone: {phone}",
    "Tel. {phone}",
    "Paid with card {card}.",
    "Card number: {card}",
    "Logged in from {ip}",
    "IBAN {account}",
    "SSN: {account}",
    'token = "{secret}"',
    'api_key = "{secret}"',
    "secret: {secret}",
    "password={secret}",
    "Authorization: Bearer {secret}",
    "{key}",
    "{key} or {key}",
    "The script sends {key} with each call, and {key} if that fails.",
    "Use {key} to sign in.",
    "login({key})",
    'value: "{key}"',
    "{email}",
    "{phone}",
    "{card}",
    "{ip}",
    "{card} {card}",
    "{phone} {ip}",
    "Updated to version {version}.",
    "Released under the Open Data License, Version {version}.",
    "It was built on {date} in {place}.",
    "The total is {amount} for {count} items.",
    "See chapter {count}, page {count} and Table {count}.",
    "The name of the town is {place}.",
    "They met at {place} and went from {place} to {place}.",
    "Read more at {link}",
    "Fixed in commit {checksum}.",
    "{checksum}",
    "Copy {files} into the folder.",
    'title = "{place}"',
    "size: {count}",
    "{date}",
    "{amount}",
    "{place}",
    "{heading}",
    "{heading}, {heading}",
)

# Format symbols: # is a digit, % a hexadecimal digit, ? a letter or digit, ^ an uppercase letter,
# ! an uppercase letter or digit, * a random lowercase word and & a random capitalised word.
PII_FORMATS = {
    "name": ("& &", "& &", "&", "& ^. &", "& &-&"),
    "address": ("## & Street", "### & Road", "#### & & Avenue", "# & Lane"),
    "email": ("*.*@*.com", "*##@*.*.org", "* [at] * [dot] com", "*(at)*.net"),
    "phone": ("+# (###) ###-####", "(###) ###-####", "###-###-####", "+## ### #######"),
    "card": (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "ip": ("###.##.#.###", "##.###.###.##", "###.###.##.#"),
    "account": ("^^## #### #### #### #### ##", "^^####################", "###-##-####"),
    "secret": ("%" * 20, "%" * 32, "%" * 40, "?" * 14, "?" * 28, "?" * 44),
    # Access keys with a documented provider prefix.
    "key": (
        "AKIA" + "!" * 16,
        "AIza" + "?" * 35,
        "ghp_" + "?" * 36,
        "sk_live_" + "?" * 24,
    ),
}
NON_PII_FORMATS = {
    "version": ("#.#", "#.##.#", "#"),
    "date": ("####-##-##", "##/##/####", "## & ####", "& ##, ####", "##:##:##"),
    "amount": ("##.##", "#,###,###", "######", "### ###"),
    "count": ("#", "##", "###", "####"),
    "place": ("&", "& &", "& & &"),
    "heading": (
        "& & & & & &",
        "& & & & & & & & & & & & & & & &",
        "^^^ ^^^^^ ^^ ^^^^^^^",
    ),
    "files": ("*.*", "*.* *.*", "*.* *.* *.* *.* *.* *.* *.* *.*"),
    "checksum": ("%" * 32, "%" * 40, "%" * 64),
    "link": ("www.*.com/*", "https://*.org/*-*"),
}
FORMATS = PII_FORMATS | NON_PII_FORMATS


def generate_training_examples(
    spark: SparkSession, examples_per_template: int = 16, seed: int = 0
) -> DataFrame:
    """Generate labelled `text` and `spans` rows by filling each template with random values."""
    rng = random.Random(seed)
    rows = [
        _generate_example(template, rng)
        for template in SENTENCE_TEMPLATES
        for _ in range(examples_per_template)
    ]
    rows += [
        (_generate_filler_text(rng, 12), []) for _ in range(10 * examples_per_template)
    ]
    return create_small_dataframe(spark, rows, f"text string, spans {SPANS_SCHEMA}")


def _generate_example(template: str, rng: random.Random) -> tuple[str, list[dict]]:
    text, spans = _generate_filler_text(rng, 4), []
    for literal, kind, _, _ in string.Formatter().parse(template):
        text += literal
        value = _fill_format(rng.choice(FORMATS[kind]), rng) if kind else ""
        if kind in PII_FORMATS:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value
    return f"{text} {_generate_filler_text(rng, 4)}".rstrip(), spans


def _fill_format(fmt: str, rng: random.Random) -> str:
    alphabets = {
        "#": string.digits,
        "%": "0123456789abcdef",
        "?": string.ascii_letters + string.digits,
        "^": string.ascii_uppercase,
        "!": string.ascii_uppercase + string.digits,
    }

    def replace_symbol(match: re.Match) -> str:
        if match[0] in alphabets:
            return rng.choice(alphabets[match[0]])
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return word.capitalize() if match[0] == "&" else word

    return re.sub(r"[#%?^!*&]", replace_symbol, fmt)


def _generate_filler_text(rng: random.Random, max_words: int) -> str:
    """Generate up to `max_words` non-PII words, each followed by a separator ending in a space."""
    stop_words = "the of and to in is was at by for from with it on a".split()
    formats = (
        ["*"] * 24
        + ["&"] * 10
        + ["^", "^^^^", *stop_words, *map(str.capitalize, stop_words[:6])]
    )
    separators = [" "] * 12 + [". ", ". ", ", ", ", ", "! ", "?! ", ": ", " | ", " - "]
    word_indices = range(rng.randint(0, max_words))
    return "".join(
        _fill_format(rng.choice(formats), rng) + rng.choice(separators)
        for _ in word_indices
    )
