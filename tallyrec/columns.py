"""Column names shared across modules."""

USER = "user_id"
ITEM = "item_id"
RATING = "rating"
NEIGHBOUR = "neighbour_id"
PAIR = [USER, ITEM]
RATING_COLUMNS = [USER, ITEM, RATING]

COUNTRY = "country"
PAY = "yearly_pay"
