"""Generate annotated training data by injecting synthetic PII and hard negatives into an unlabelled corpus."""

import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tapeworks.llm.personal.candidates import (
    CONTEXT_KEYWORDS,
    NAME_STOPWORDS,
    Span,
    find_strict_spans,
    iban_remainder,
    passes_luhn,
)
from tapeworks.llm.rows import select_id_and_text
from tapeworks.llm.words import split_batches
from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Template placeholders: # is a digit, % a hex digit, ? an integer from 0 to 255, ~ a word and ^ a capitalised word.
# Text before | is a context prefix and is not part of the value.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~.~@~.com",
        "~é@~.fr",
        "~ [at] ~ [dot] org",
        "~(at)~.net",
        "~ at ~ dot com",
        "~## @ ~.de",
    ),
    "ip": (
        "?.?.?.?",
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "fe80::%%%%:%%%%",
        "2a0#:%%%%::%",
    ),
    "card": (
        "4##############",
        "4### #### #### ###",
        "5###-####-####-###",
        "5###.####.####.###",
        "37## ###### ####",
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "+## ## #### ####",
            "+###########",
            "(###) ###-####",
            "###-###-####",
        ),
        *("###.###.####", "1-###-###-####", "0# ## ## ## ##", "0## #### ####"),
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00BANK##############",
        "FR00 #### #### #### #### #### ###",
    ),
    "address": ("## ^ Street", "#### ^ ^ Ave", "# ^ Road", "### ^ Lane"),
    "name": ("Mr. |^ ^", "Dr |^ ^", "Dear |^ ^", "my name is |^ ^", "Ms. |^"),
}
# Formats that only count as PII when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("##########", "###-####", "0### ######", "0##/#######", "### ### ####"),
    "ssn": ("#########", "### ## ####"),
    "birthdate": ("19##-0#-1#", "1#/0#/19##", "2#.0#.200#", "#/#/19##"),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "#.#######",
        "####.####",
        "### ### ###",
        "19##-20##",
        "978-#-###-#####-#",
        "#.#.####.###",
        "3##.4##.?.?",
    ),
    *(
        "1#:3#:2#",
        "%%:%%:%%:%%:%%:%%",
        "## ### # #### ## ### ##",
        "#### #### #### ####",
        "17###########",
        "########",
    ),
    *(
        "# # # # # # # #",
        "? ? ? ? ? ?",
        "##.## ##.## #.##",
        "20##-0#-1# 1#:3#",
        "################",
        "1.###.###",
    ),
    *("~ at ~.com", "~ @ #.##", "AB## #### #### ####", "XK##############"),
    *(f"Dear {role}," for role in NAME_STOPWORDS),
    *(
        template
        for templates in _AMBIGUOUS_TEMPLATES.values()
        for template in templates
    ),
)
_EVIDENT_FORMS, _AMBIGUOUS_FORMS, _OTHER_FORMS = (
    [
        (kind, template)
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]
    for templates_by_kind in (
        _UNAMBIGUOUS_TEMPLATES,
        _AMBIGUOUS_TEMPLATES,
        {"other": _HARD_NEGATIVE_TEMPLATES},
    )
)
_INSERTS_PER_TEXT = 4


def _fill_template(template: str, rng: random.Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: f"{rng.randrange(16):x}",
        "?": lambda: str(rng.randrange(256)),
        "~": random_word,
        "^": lambda: random_word().title(),
    }
    return re.sub(r"[#%?~^]", lambda match: generators[match[0]](), template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            value + digit
            for digit in string.digits
            if passes_luhn(re.sub(r"\D", "", value) + digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value


def _generate_synthetic_value(rng: random.Random) -> tuple[str, str, str]:
    """Return a random (kind, context prefix, value) tuple. Hard negatives have the kind ``other``."""
    templates = rng.choices(
        [_EVIDENT_FORMS, _AMBIGUOUS_FORMS, _OTHER_FORMS], weights=[3, 1, 3]
    )[0]
    kind, template = rng.choice(templates)
    prefix, _, template = template.rpartition("|")
    if kind in CONTEXT_KEYWORDS and (
        templates is _AMBIGUOUS_FORMS or rng.random() < 0.3
    ):
        prefix = rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(
            [" ", ": ", " is ", " number ", " on "]
        )
    return kind, prefix, _with_check_digits(kind, _fill_template(template, rng))


def _annotate(doc_id: int | None, original_text: str) -> dict:
    rng = random.Random(original_text if doc_id is None else doc_id)
    words = original_text.split(" ")
    text, spans, cursor = "", set(), 0
    for insert_idx in sorted(rng.choices(range(len(words) + 1), k=_INSERTS_PER_TEXT)):
        text += " ".join([*words[cursor:insert_idx], ""])
        # PII values are often adjacent, as in a line of contact details.
        for separator in [
            *[" "] * rng.choice([0, 0, 1, 2]),
            rng.choice([" ", " ", ", ", ". ", "\n"]),
        ]:
            kind, prefix, value = _generate_synthetic_value(rng)
            text += prefix
            if kind != "other":
                spans.add(Span(kind, len(text), len(text) + len(value)))
            text += value + separator
        cursor = insert_idx
    text += " ".join(words[cursor:])
    spans.update(find_strict_spans(text))
    return {
        "doc_id": doc_id,
        "text": text,
        "spans": [span._asdict() for span in sorted(spans)],
    }


def _annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "spans": pa.list_(span_type)}
    )
    for batch in split_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [_annotate(row["doc_id"], row["text"]) for row in batch.to_pylist()], schema
        )


def annotated_examples(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, augmented ``text`` and ground-truth ``spans``. Output is deterministic."""
    schema = "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
    return select_id_and_text(docs).mapInArrow(_annotate_batches, schema)
