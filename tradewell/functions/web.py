"""Shop and product addresses, JSON language packs and lists written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Languages of a product's texts, in the order of the pack.
LANGUAGES = ["en", "es", "ko", "ms", "fr", "de"]


def strip_scheme(address: Column) -> Column:
    """A site's host and path in lower case, without scheme and closing slashes; NULL if nothing is left."""
    bare = F.regexp_replace(F.regexp_replace(F.lower(F.trim(address)), "^https?://", ""), "/+$", "")
    return F.when(bare != "", bare)


def with_scheme(address: Column) -> Column:
    """An address with ``https://`` unless it has a scheme, without closing slashes; NULL if blank."""
    site = F.regexp_replace(F.trim(address), "/+$", "")
    return F.when(site != "", F.when(F.lower(site).rlike("^https?://"), site).otherwise(F.concat(F.lit("https://"), site)))


def json_text(json: Column, path: str) -> Column:
    """Text at ``path``; NULL if it is blank or missing, or the JSON is broken."""
    found = F.get_json_object(json, path)
    return F.when(F.trim(found) != "", found)


def product_url(platform: Column, detail: Column, site: Column) -> Column:
    """Address of a listed product.

    WooCommerce gives it in the product's record; Shopify has it under the shop's ``site`` by the
    product's handle.  Others, and products without these texts, have none.
    """
    by_handle = F.concat(with_scheme(site), F.lit("/products/"), json_text(detail, "$.handle"))
    kind = F.upper(platform)
    return F.when(kind == "WOOCOMMERCE", json_text(detail, "$.product.permalink")).when(kind == "SHOPIFY", by_handle)


def language_pack(json: Column, names: dict[str, str] | None = None) -> Column:
    """A JSON map of texts by language as JSON with the languages of ``LANGUAGES`` only.

    ``names`` gives the source's key for a language where it isn't the code itself.  Languages
    without text are left out; a pack that is NULL, blank or broken is NULL.
    """
    names = names or {}
    texts = [F.get_json_object(json, f"$.{names.get(code, code)}").alias(code) for code in LANGUAGES]
    return F.when(F.get_json_object(json, "$").startswith("{"), F.to_json(F.struct(*texts)))


def parse_list(text: Column) -> Column:
    """Items of a list written as text, with or without brackets and quotes; NULL if there are none.

    Items are trimmed and keep their places, empty ones included: ``[1,,"a b"]`` is ``1``, an
    empty text and ``a b``.
    """
    bare = F.trim(F.regexp_replace(text, r"[\[\]\"]", ""))
    return F.when(bare != "", F.transform(F.split(bare, ","), lambda item: F.trim(item)))


def list_item(text: Column, position: int) -> Column:
    """Item of such a list by its place from 0; NULL if there is none or it is empty."""
    found = F.get(parse_list(text), F.lit(position))
    return F.when(found != "", found)
