"""Domain constants for the delivery app: funnel steps, order types, segments and keys.

A *vertical* is a shop category. *Food* covers restaurants and coffee; *QC* (quick commerce) covers
the grocery verticals: market, pharmacy, drinks, pets, shops, flowers and kiosks. A
*session-vertical* (or *stop*) is one session's activity in one vertical.
"""

# Funnel step flags, in funnel order.
FUNNEL_STEPS = (
    "shop_list",
    "shop_details",
    "product_clicked",
    "product_choice_opened",
    "add_to_cart",
    "cart_clicked",
    "checkout_loaded",
    "transacted",
)
CART_STEPS = ("add_to_cart", "cart_clicked", "checkout_loaded")
PRODUCT_INTERACTION_EVENTS = ("searched", "product_clicked", "product_choice_opened")

QC_VERTICALS = ("market", "pharmacy", "drinks", "pets", "shops", "flowers", "kiosks")

# Order count columns; a positive value means the order was confirmed in that vertical.
FOOD_COUNTERS = ("n_restaurant", "n_coffee")
QC_COUNTERS = tuple(f"n_{vertical}" for vertical in QC_VERTICALS)

# Business type codes for Food, and for services that are neither Food nor QC.
FOOD_TYPES = (1, 7)
OTHER_SERVICE_TYPES = (0, 9, 10, 11, 13)

ORDER_FLAGS = ("food_in_period", "qc_in_period", "qc_before", "market_before")

# The two segments without a QC order in the period.
NO_QC_SEGMENTS = ("Y_Food_&_N_QC", "N_Food_&_N_QC")

# Placeholder user IDs that the trackers log for signed-out users.
PLACEHOLDER_USER_IDS = ("0", "NOT_SET", "not_yet")

# The business line covered by the funnel analysis.
GROCERY_TRIBE = "Groceries"

# Maps each web analytics export ID to its platform.
PLATFORM_BY_EXPORT = {
    "e0": "Android",
    "e1": "iOS",
    "e2": "Web Desktop",
    "e3": "Web Mobile",
}

# Default catalog country for the product jobs.
HOME_COUNTRY_ID = 1

VISIT_KEY = ("visitor_id", "visit_id", "platform")
SESSION_KEY = ("session_date", *VISIT_KEY)
SESSION_VERTICAL_KEY = (*SESSION_KEY, "vertical")
USER_BASE_KEY = ("user_id", "country", "vertical")
PRODUCT_KEY = ("country_id", "product_id")
