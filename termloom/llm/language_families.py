"""Mapping from language codes to language families."""

import re
from collections.abc import Mapping

# Each language lists its ISO 639-1 code, if it has one, then its ISO 639-2 and 639-3 codes.
_CODES_BY_FAMILY = {
    "baltic": "lt/lit lv/lav/lvs",
    "bantu": "rw/kin sn/sna sw/swa/swh xh/xho zu/zul",
    "celtic": "br/bre cy/cym/wel ga/gle gd/gla",
    "dravidian": "kn/kan ml/mal ta/tam te/tel",
    "finnic": "et/est/ekk fi/fin",
    "germanic": """
        af/afr da/dan de/deu/ger en/eng fo/fao fy/fry is/isl/ice lb/ltz nb/nob nds nl/nld/dut
        nn/nno no/nor sv/swe""",
    "indo-aryan": "as/asm bn/ben gu/guj hi/hin mr/mar ne/nep/npi or/ori/ory pa/pan si/sin ur/urd",
    "iranian": "ckb fa/fas/per/pes ku/kur/kmr ps/pus tg/tgk",
    "malayo-polynesian": "ceb id/ind jv/jav ms/msa/may/zsm su/sun tl/tgl/fil",
    "romance": "ast ca/cat es/spa fr/fra/fre gl/glg it/ita la/lat oc/oci pt/por ro/ron/rum",
    "semitic": "am/amh ar/ara/arb arz he/heb mt/mlt",
    "sinitic": "wuu yue zh/zho/chi/cmn",
    "slavic": """
        be/bel bg/bul bs/bos cs/ces/cze hr/hrv mk/mkd/mac pl/pol ru/rus sk/slk/slo sl/slv sr/srp
        uk/ukr""",
    "turkic": "az/aze/azj kk/kaz ky/kir tk/tuk tr/tur tt/tat uz/uzb/uzn",
}
FAMILY_BY_CODE = {
    code: family
    for family, codes in _CODES_BY_FAMILY.items()
    for code in re.findall(r"\w+", codes)
}


def get_language_family(
    label: str, families: Mapping[str, str] = FAMILY_BY_CODE
) -> str:
    """Return the family of a label like ``de``, ``pt-BR`` or ``eng_Latn``, or the label if unknown."""
    return families.get(label) or families.get(
        re.split("[-_]", label)[0].lower(), label
    )
