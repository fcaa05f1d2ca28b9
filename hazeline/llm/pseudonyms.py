"""Replace personal data by keyed pseudonyms of the same format. Built-in functions only.

A value is validated, split into numeric fields, sent through a Feistel permutation and written
back into its own layout. Equal values get equal pseudonyms in every document and different values
different ones, so counts and joins still work. It takes one pass, with no table and no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hazeline.llm import feistel
from hazeline.llm.documents import text_column, with_struct_fields
from hazeline.llm.expressions import bind, or_empty
from hazeline.llm.pii_formats import FORMATS, Format


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Rewrite ``text``, and list each replacement's ``kind`` and new ``value`` in ``pseudonyms``.

    By default this covers card numbers, IBANs, social security and phone numbers, IPv4 addresses,
    dates and the mailbox of e-mail addresses. What fails its check digit, range or calendar is left
    alone. A null text stays null, and each row is treated on its own, whatever its id.

    Whoever has the key can undo this with ``restore``, and so can whoever reads the query plan,
    which holds a digest of it. As in any permutation, a value from a small range may map to itself.
    """
    return with_struct_fields(docs, _rewrite_text(key, formats, inverse=False))


def restore(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Turn the ``text`` that ``pseudonymize`` made back into the original."""
    return docs.withColumn("text", _rewrite_text(key, formats, inverse=True)["text"])


def _rewrite_text(key: str, formats: Sequence[Format], inverse: bool) -> Column:
    if not key or not formats:
        raise ValueError("give a key and at least one format")
    text = text_column()
    any_format = lit("|".join(f"(?:{form.pattern})" for form in formats))

    def assemble(found: Column) -> Column:
        pieces = zip_with(
            split(text, any_format),
            found,
            lambda gap, new: concat_ws("", gap, new["value"]),
        )
        return struct(
            when(size(found) > 0, array_join(pieces, "")).otherwise(text).alias("text"),
            F.filter(found, lambda new: new["kind"].isNotNull()).alias("pseudonyms"),
        )

    # Every format has a digit or an @, and this test is far cheaper than the full pattern.
    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, any_format, 0))
    replaced = transform(
        or_empty(matches), lambda value: _replace_match(value, key, formats, inverse)
    )
    return bind(replaced, assemble)


def _replace_match(
    value: Column, key: str, formats: Sequence[Format], inverse: bool
) -> Column:
    """The kind and pseudonym of one match, or no kind and the match itself if it is invalid."""

    def replace(chosen: Column) -> Column:
        def by_format(use) -> Column:
            return coalesce(
                *(when(chosen == n, use(form)) for n, form in enumerate(formats))
            )

        def convert(fields: Column) -> Column:
            kind = lit([form.kind for form in formats])[chosen]
            numbers = feistel.permute(fields, key, kind, inverse)
            new = bind(
                numbers, lambda moved: by_format(lambda form: form.write(value, moved))
            )
            valid = feistel.in_range(fields)
            written = when(valid, new).otherwise(value)
            return struct(when(valid, kind).alias("kind"), written.alias("value"))

        return bind(by_format(lambda form: form.fields(value)), convert)

    fits = (
        when(value.rlike(rf"\A(?:{form.pattern})\z"), n)
        for n, form in enumerate(formats)
    )
    return bind(coalesce(*fits), replace)
