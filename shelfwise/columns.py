"""Column name constants. Source columns keep their original Spanish names from the feed."""

RETAILER_ID = "id_comercio"
BANNER_ID = "id_bandera"
STORE_ID = "id_sucursal"
PRODUCT_CODE = "id_producto"
EAN = "productos_ean"

ID_COLUMNS = [RETAILER_ID, BANNER_ID, STORE_ID, PRODUCT_CODE, EAN]

# Composite keys. Banner and store ids are not globally unique, so each key includes its parent ids.
BANNER_KEY = [RETAILER_ID, BANNER_ID]
STORE_KEY = [*BANNER_KEY, STORE_ID]
LISTING_KEY = [*STORE_KEY, EAN]

CHAIN_NAME = "comercio_bandera_nombre"

STORE_NAME = "sucursales_nombre"
STORE_TYPE = "sucursales_tipo"
STORE_DETAIL_COLUMNS = [STORE_NAME, STORE_TYPE, "sucursales_calle", "sucursales_numero"]

DESCRIPTION = "productos_descripcion"
BRAND = "productos_marca"

LIST_PRICE = "productos_precio_lista"
REFERENCE_PRICE = "productos_precio_referencia"
PROMO_1 = "productos_precio_unitario_promo1"
PROMO_2 = "productos_precio_unitario_promo2"
MONEY_COLUMNS = [LIST_PRICE, REFERENCE_PRICE, PROMO_1, PROMO_2]

FEED_DATE = "feed_date"

# Columns of the stored tables.
RETAILER_COLUMNS = [*BANNER_KEY, CHAIN_NAME]
STORE_COLUMNS = [*STORE_KEY, *STORE_DETAIL_COLUMNS]
PRICE_COLUMNS = [
    EAN,
    *STORE_KEY,
    LIST_PRICE,
    REFERENCE_PRICE,
    DESCRIPTION,
    PROMO_1,
    PROMO_2,
]
CATALOG_COLUMNS = [EAN, DESCRIPTION, BRAND, PRODUCT_CODE]

# Query output columns.
BEST_PRICE = "precio_minimo"
BASKET_TOTAL = "total_carrito"
PRODUCTS_FOUND = "productos_encontrados"
POSITION = "position"
