"""Entity kinds and identifiers as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingweave.rules import EXCHANGES, BuildOptions, KindRules

COMPANY = "company"
PERSON = "person"


def counterparty_is_company(name: Column, rules: KindRules = KindRules()) -> Column:
    """A counterparty is a company when its name exceeds the byte limit."""
    return F.octet_length(name) > F.lit(rules.max_person_bytes)


def shareholder_is_company(name: Column, rules: KindRules = KindRules()) -> Column:
    """A shareholder is a company under the byte rule, or by a company-like name.

    Company-like means a listed ending, a listed word inside the name, or a
    listed exact name. All tests are case-sensitive.
    """
    cond = counterparty_is_company(name, rules)
    for suffix in rules.company_suffixes:
        cond = cond | name.endswith(suffix)
    for word in rules.company_words:
        cond = cond | name.contains(word)
    return cond | name.isin(list(rules.company_names))


def partner_is_company(name: Column, options: BuildOptions) -> Column:
    """Whether a customer or supplier becomes a company node, by the rule that ``options`` chooses."""
    rule = shareholder_is_company if options.partners_as_holders else counterparty_is_company
    return rule(name, options.kinds)


def kind(is_company: Column) -> Column:
    return F.when(is_company, F.lit(COMPANY)).otherwise(F.lit(PERSON))


def entity_id(name: Column) -> Column:
    """Companies, products and industries are identified by md5 of the name."""
    return F.md5(name)


def scoped_id(scope: Column, name: Column) -> Column:
    """People are identified within a listed company: md5(gpdm || name).

    ``concat`` is null when either side is null, so a missing name gives no id.
    """
    return F.md5(F.concat(scope, name))


def edge_id(relation: str, *keys: Column) -> Column:
    """A stable 32-hex-digit edge id from the relation and its dedupe key."""
    parts = [F.coalesce(k.cast("string"), F.lit("\u0002")) for k in keys]
    return F.md5(F.concat_ws("\u0001", F.lit(relation), *parts))


def exchange_of(code: Column) -> Column:
    """Exchange name from the stock-code suffix; null for other suffixes."""
    out = None
    for suffix, exchange in EXCHANGES:
        out = (F.when if out is None else out.when)(code.endswith(suffix), F.lit(exchange))
    return out


def decode(c: Column, mapping: tuple[tuple[str, str], ...]) -> Column:
    """Map codes to labels; null when the code is unknown."""
    out = None
    for key, value in mapping:
        out = (F.when if out is None else out.when)(c == F.lit(key), F.lit(value))
    return out


def precedence(c: Column, keys: tuple[str, ...]) -> Column:
    """Rank of a code in an ordered list (0 first); unknown codes sort last."""
    out = None
    for i, key in enumerate(keys):
        out = (F.when if out is None else out.when)(c == F.lit(key), F.lit(i))
    return out.otherwise(F.lit(len(keys)))
