"""Constants for the visitor actions in the event export and the published tables."""

# Discovery methods: how a visitor found products. Navigation is the fallback if no other applies.
PROMOTION = "clicked_promotion"
PRODUCT_LANDING = "landPDP"
LISTING_LANDING = "landPLP"
SEARCH = "search"
NAVIGATION = "navigation"
DISCOVERY_METHODS = (PROMOTION, PRODUCT_LANDING, LISTING_LANDING, SEARCH)

# Funnel steps: what a visitor did with a product. Numeric prefixes make them sort in funnel order.
IMPRESSION = "1.impression"
CLICK = "2.click"
PRODUCT_VIEW = "3.pdpView"
WISHLIST = "4.atw"
BASKET = "5.atb"
PURCHASE = "6.purchase"

# Events that can represent a discovery action.
DISCOVERY_EVENTS = ("session_start", "select_promotion", "view_search_results")

# Maps an event name to the funnel step assigned to each of its items.
EVENT_TO_STEP = {
    "view_item_list": IMPRESSION,
    "view_promotion": IMPRESSION,
    "select_item": CLICK,
    "view_item": PRODUCT_VIEW,
    "add_to_wishlist": WISHLIST,
    "add_to_cart": BASKET,
    "purchase": PURCHASE,
}

# The journey table's column for each step. It holds the session id on rows of that step, so
# dashboards can compute sessions per step with a distinct count.
STEP_COLUMNS = {
    IMPRESSION: "impressions",
    CLICK: "clicks",
    PRODUCT_VIEW: "pdpViews",
    WISHLIST: "atw",
    BASKET: "atb",
    PURCHASE: "purchase",
}

# Display labels for the discovery methods and funnel steps in the Sankey diagram.
SANKEY_LABELS = {
    PROMOTION: "Clicked promotion",
    PRODUCT_LANDING: "Landed on PDP",
    LISTING_LANDING: "Landed on PLP",
    SEARCH: "Search",
    NAVIGATION: "Navigation",
    IMPRESSION: "impression",
    CLICK: "click",
    PRODUCT_VIEW: "pdpView",
    WISHLIST: "atw",
    BASKET: "atb",
    PURCHASE: "purchase",
}

# Placeholder values the collector sends for a missing SKU or transaction id.
PLACEHOLDERS = ("", "(not set)")

# Composite key of a visit; session ids alone are not unique across visitors.
VISIT_KEY = ("session_id", "user_pseudo_id")
