"""Maps source-system unit and material type codes to groups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.functions.arrays import string_map
from packlens.functions.text import lookup_key

# Unit group -> its unit codes.
UNIT_GROUPS = {
    "CHM": "KG KGS KGA KGW G GR GM MG LB LBS OZ OZA GW TON DR",
    "Liquid": "L LT ML CC CL CCM GLL",
    "Discrete": "EA PC PCS PKT PK PAK PCK CS CSE CT CA ST GRO BX",
    "Containers": "BOT BOTTLE ROLL ROL REEL KAR",
    "Dimensional": "FT YD KM DM M M1 M2 KM2 YD2 FT3 SQM MYD MI SM LM LF MH KN CH",
}

# Type category -> its material type codes.
TYPE_CATEGORIES = {
    "FINISHED_PRODUCT": "FERT EPF",
    "SEMI_FINISHED": "HALB",
    "RAW_MATERIAL": "ROH ZROH",
    "PACKAGING_MATERIAL": "VERP",
    "PACKAGING": "PACK SAPR",
    "TRADED_GOOD": "TRAD",
    "TRADING_GOOD": "HAWA",
    "TRADE_PRODUCT": "TPF",
    "SUBCONTRACT_COMPONENT": "ERSA",
    "API": "API",
    "INTERMEDIATE": "ZHBG IM",
    "INTERMEDIATE_GOOD": "IG",
    "EXCIPIENT": "EPC ZEXI",
    "NON_VALUATED": "UNBW",
}


def _lookup_code_group(code: Column, groups: Mapping[str, str], default: str) -> Column:
    group_by_code = {
        member: group for group, members in groups.items() for member in members.split()
    }
    return F.coalesce(F.try_element_at(string_map(group_by_code), code), F.lit(default))


def unit_group(unit_code: Column | str) -> Column:
    """Map a unit code to its group, ignoring case. Padded, unknown and null codes are ``Unclassified``."""
    return _lookup_code_group(F.upper(unit_code), UNIT_GROUPS, "Unclassified")


def type_category(type_code: Column | str) -> Column:
    """Map a material type code to its category, ignoring case and padding. Unknown and null codes are ``OTHER``."""
    return _lookup_code_group(lookup_key(type_code), TYPE_CATEGORIES, "OTHER")
