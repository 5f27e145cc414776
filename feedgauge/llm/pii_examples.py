"""A small labelled dataset for training the PII tagger when no annotated corpus is available.

All names, numbers and addresses are synthetic, generated from the patterns below.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources.local import create_local_dataframe

SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# In a pattern, # is a digit, ~ a number up to 255, % a hexadecimal digit, ^ a capitalised word,
# * a lowercase word and {a|b} a random choice. Square brackets mark the PII span.
_PATTERNS = {
    "email": (
        "{|||mailto:|email: |<}[{*|*.*|*_*|*##|*.##|^.^}@{*|*#|*.*|*#.*}.{com|org|net|fr|de}]",
        "[{*|*.*}{(at)| (at) }*.{com|org|net}]",
    ),
    "ip": ("{||host |from }[~.~.~.~]", "[%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%]"),
    "card": (
        "{||card }[{################|#### #### #### ####|####-####-####-####}]",
        "{||card }[{###############|#### ###### #####}]",
    ),
    "phone": (
        "{||call |Tel: }[{+# (###) ###-####|+## ## #### ####|+## # ## ## ## ##|+###########}]",
        "{||call |Phone: }[{(###) ###-####|###-###-####|###.###.####}]",
        "{call|phone|Tel.|Tel:|Phone:|fax} [{###-####|0# ## ## ## ##|0### #######|##########}]",
    ),
    "name": (
        "{Mr|Mr.|Mrs|Mrs.|Ms.|Dr|Dr.|Prof.|Mme|Monsieur|Madame|Herr|Frau|Señor|Señora} [{^|^ ^}]",
        "{my name is|My name is|Name:|Dear|Signed by|Regards,|Sincerely,} [^ ^]",
    ),
    "address": (
        "{|at }[{##|###|####} ^ {Street|Road|Avenue|Lane|Drive|Boulevard}]",
        "[{#|##} {rue|avenue|boulevard} ^]",
    ),
    "national_id": ("{||SSN |SSN: }[###-##-####]",),
    "birth_date": (
        "{born|born on|DOB|DOB:|date of birth:} [{####-##-##|##/##/####|##.##.####}]",
    ),
    None: (
        "{|on |since |updated |Date: }{####-##-##|##/##/####|##.##.####}",
        "{version|Version|v|section} {#|#.#|#.##.#}{|.}",
        "{#|##|###|####|######|##.##|#,###|##:##|####-####|(####)|$##}{|| ^| ^ ^}",
        "{order|invoice|ISBN|id} {########|##########|###-#-##-######-#}",
        "{the|The|in|of|*,|*.|^.} {^ ^|^ ^ ^|^. ^|^. ^. ^|^ ^ ^ ^ ^}",
        "{Is|As|It|In|Of|On|No|My|De|Es|Er|Il|La|Her|Des}{.|.|,|} {^|^ ^}",
        '{key = "|commit |}{%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%|%%%%%%%%}{"|}',
        "{https://*.com/*|www.*.org|*.txt|@*|*_*(*)|*-*|*!!|*&&&|*$$$|(*)|*: *}",
        "{name|dear|born|call|phone|card|street|road|drive|The name is|signed by} {*|the *}",
    ),
}
_FILLER_WORDS = "the of and to a in is at on by my le la de et der die und el y".split()
_SYLLABLES = (
    "an ber co di en fa gu hel in jo ka lé mo nu or pi ra st th ul ven wü".split()
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate filler ``text`` containing PII or hard negatives, labelled with PII ``spans``."""
    rng = random.Random(seed)
    patterns = [
        (kind, pattern) for kind, variants in _PATTERNS.items() for pattern in variants
    ]
    rows = [_generate_example(*rng.choice(patterns), rng) for _ in range(n_examples)]
    return create_local_dataframe(spark, rows, SCHEMA)


def _generate_example(
    kind: str | None, pattern: str, rng: random.Random
) -> tuple[str, list[dict]]:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))

    def generate_filler() -> str:
        text = rng.choice(_FILLER_WORDS) if rng.random() < 0.3 else generate_word()
        apply_case = rng.choices([str.lower, str.title, str.upper], [16, 3, 1])[0]
        return apply_case(text) + rng.choices(["", ",", ".", " |"], [20, 2, 3, 1])[0]

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice("0123456789abcdef"),
        "~": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "^": lambda: generate_word().title(),
        "*": generate_word,
    }
    template = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), pattern
    )
    rendered = "".join(
        generators[char]() if char in generators else char for char in template
    )
    prefix, suffix = (
        [generate_filler() for _ in range(rng.randrange(7))] for _ in range(2)
    )
    punctuation = rng.choice(["", "", ",", "."])
    if kind == "name" and not punctuation:
        suffix[:1] = [generate_word()]
    text = " ".join([*prefix, rendered + punctuation, *suffix])
    spans = (
        [{"kind": kind, "start": text.index("["), "end": text.index("]") - 1}]
        if kind
        else []
    )
    return text.replace("[", "").replace("]", ""), spans
