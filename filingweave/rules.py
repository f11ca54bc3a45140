"""Word lists, role codes and behaviour options of the graph build.

The lists are data, not code: callers may pass their own ``NameRules`` or
``BuildOptions``. The defaults reproduce the established cleaning of the
disclosure exports, including its known over- and under-reach, so results
stay comparable with graphs built earlier.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Stock codes: six digits, a dot and the exchange suffix. Anything else in the
# gpdm column is a workbook footer note.
STOCK_CODE_PATTERN = r"\A[0-9]{6}\.(SZ|SH|BJ)\z"


@dataclass(frozen=True)
class NameRules:
    """Rules that turn a raw counterparty cell into entity names."""

    # A name must contain an ASCII letter or a CJK ideograph U+4E00-U+9FA5.
    letters: str = "[a-zA-Z一-龥]"
    # Masked names such as "A公司": one letter, then only CJK, spaces or pipes.
    masked: str = "\\A[a-zA-Z][ |一-龥]+\\z"
    # Rank placeholders at the start ("n-th largest", "top n", "n-th place").
    rank_placeholder: str = (
        "\\A(第[一二三四五六七八九十][大名]|前[一二三四五六七八九十]名)"
    )
    # Annotation markers; the text from the first one onwards is cut off,
    # applied one marker after another in this order.
    cut_markers: tuple[str, ...] = (
        "（原", "（含", "（同", "（购", "（不", "（总", "（关联", "（注", "注", "（合并", "（包",
    )
    # Label separators; if present, the second field is kept (ASCII, then full-width).
    label_separators: tuple[str, ...] = (":", "：")
    # Boilerplate words deleted one after another, in this order.
    boilerplate: tuple[str, ...] = (
        "供应商一", "供应商", "供货商", "医药商", "实际控制人", "同一实际控制人", "军工", "军品",
        "排名第", "客户", "单位", "收入", "销售商", "经销商", "自然人", "同一控制", "所属", "下属",
        "名称", "合计",
    )
    # "and its affiliates" phrases and delimiters that split joint names,
    # tried in this order at each position.
    splitters: tuple[str, ...] = (
        "及其分子公司", "及其关联方", "及其子公司", "及其关联公司", "及其附属公司", "及子公司",
        "子公司", "及单位", "及其企业", "及其实际控制的公司", "及同一控制", "及控股公司",
        "及关联方", "及企业", "及其研究所", "及其主要关联企业", "与", ";", "、", "/",
    )
    # Junk names removed by exact, case-sensitive match.
    stoplist: tuple[str, ...] = (
        "-1", "-2", "-3", "-4", "-5", "-6", "-7", "-8",
        "A", "B", "C", "D", "E", "-A", "-B", "-C", "-D", "-E",
        "一", "二", "三", "四", "五", "(一)", "(二)", "(三)", "(四)", "(五)",
        "1A", "2A", "3A", "4A", "5A", "a1", "A2", "A3", "A4", "a5",
        "B1", "B2", "B3", "b4", "B5", "AA", "AI", "AR", "AU", "BG", "BJ", "GE", "Ec", "3M",
        "1造船厂", "2造船厂", "ABB小计", "FI美国", "(下同)", "()", ",", "=-E",
    )
    # Trim spaces before the stoplist instead of after it.
    trim_first: bool = False


@dataclass(frozen=True)
class KindRules:
    """Rules that tell people from companies."""

    # A name longer than this many UTF-8 bytes is a company.
    max_person_bytes: int = 12
    # Shareholder names with these endings, containing these words, or
    # equal to these names are companies too. All tests are case-sensitive.
    company_suffixes: tuple[str, ...] = ("limited", "公司", ".", "大学", "宾馆")
    company_words: tuple[str, ...] = ("bank",)
    company_names: tuple[str, ...] = ("AU SIU KWOK",)


# Officer role codes and the titles their edges carry, in order of precedence
# when one person holds several roles at one company.
BOARD_TITLES = (("dsz", "董事长"), ("gsds", "董事"), ("dldslr", "历任独立董事"))
CURRENT_INDEPENDENT = ("dldsxr", "现任独立董事")
SUPERVISOR_TITLES = (("gsjs", "监事"),)
MANAGER_TITLES = (("zjl", "总经理"), ("dshms", "董事会秘书"), ("gsgg", "公司高管"))

# Exchange names by stock-code suffix.
EXCHANGES = (("SZ", "深交所"), ("SH", "上交所"))
LISTED = "是"
NAME_ONLY = "否"
REGISTERED_CURRENCY = "人民币"


@dataclass(frozen=True)
class BuildOptions:
    """Switches for the documented quirks of the established graph build."""

    # Give current independent directors a board edge as well.
    include_current_independent: bool = False
    # Keep one person trade edge per report year instead of collapsing years.
    per_year: bool = False
    # Judge customers and suppliers by the shareholder rule as well.
    partners_as_holders: bool = False
    # Keep a person-shareholder node per company instead of one per name.
    keep_all_holders: bool = False
    names: NameRules = field(default_factory=NameRules)
    kinds: KindRules = field(default_factory=KindRules)


DEFAULT_OPTIONS = BuildOptions()
