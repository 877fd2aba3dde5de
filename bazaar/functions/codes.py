"""Translation of Ozon card status codes and yes/no labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ozon moderation status codes -> Russian labels used in the card report.
MODERATION_STATUS = {
    "approved": "одобрено",
    "declined": "отклонено",
    "in-moderating": "в модерации",
    "postmoderation": "постмодерация",
}

# Ozon product state codes -> Russian labels.
PRODUCT_STATE = {
    "price_sent": "цена отправлена",
    "pdf_delivered": "pdf доставлено",
    "declined": "отклонено",
    "unmatched": "нет совпадений",
    "moderated": "модерируется",
    "sku_created": "артикуль создан",
    "create_variant": "создать вариант",
    "imported": "импортирован",
}

# Ozon validation state codes -> Russian labels.
VALIDATION_STATE = {
    "success": "успешно",
    "fail": "неуспешно",
    "pending": "в процессе",
}

# State in which creating a product failed -> Russian labels.
FAILED_STATE = {
    "pdf_delivered": "pdf доставлено",
    "pics_delivered": "фото доставлены",
    "pics_stored": "фото сохранены",
    "validated": "проверено",
    "create_variant": "создать вариант",
    "hang": "висит",
    "item_created": "товар создан",
    "imported": "импортирован",
    "price_sent": "цена отправлена",
    "offer_validated": "предложение подтверждено",
    "variant_wait": "ожидание варианта",
}

# Labels for booleans and for a missing dictionary value.
YES = "Да"
NO = "Нет"
MISSING = "отсуствует"


def translate_codes(col: Column | str, mapping: dict[str, str]) -> Column:
    """Replace a code by its label; unknown codes and nulls pass through."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def yes_no(col: Column | str) -> Column:
    """Boolean -> 'Да' / 'Нет'; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c, F.lit(YES)).when(~c, F.lit(NO))
