"""Business constants and topic names shared across jobs."""

from datetime import timedelta

# In kcal. Exclusive (>) for milk routing, but inclusive (>=) for the calorie split.
CALORIE_THRESHOLD = 200

# Maximum difference between the send times of a drink and its matching nutrition record.
JOIN_BOUND = timedelta(minutes=5)

# How often a running streaming job publishes updates.
PUBLISH_INTERVAL = timedelta(seconds=30)

# Milk codes. All codes between these two map to the "other" category.
NO_MILK_CODE = 0
COCONUT_MILK_CODE = 5
MILK_CODES = tuple(range(NO_MILK_CODE, COCONUT_MILK_CODE + 1))

# Milk categories.
NO_MILK = "no_milk"
COCONUT_MILK = "coconut_milk"
OTHER_MILK = "other_milk"
MILK_CATEGORIES = (NO_MILK, COCONUT_MILK, OTHER_MILK)

# Input topics.
PRODUCTS_TOPIC = "coffee_products"
UNKEYED_PRODUCTS_TOPIC = "coffee-products"
DRINKS_TOPIC = "drinks-info"
NUTRITION_TOPIC = "nutrition-info"

# Router output topics.
MILK_TOPICS = {
    NO_MILK: "no_milk_drinks",
    COCONUT_MILK: "coconut_milk_drinks",
    OTHER_MILK: "other_milk_drinks",
}
COUNT_TOPIC = "high_calorie_count"
SUM_TOPIC = "no_milk_calories_sum"
TOTAL_TOPICS = (COUNT_TOPIC, SUM_TOPIC)

# Joiner output topics.
HIGH_CALORIE_TOPIC = "high-calorie-drinks"
LOW_CALORIE_TOPIC = "low-calorie-drinks"
BAND_TOPICS = (HIGH_CALORIE_TOPIC, LOW_CALORIE_TOPIC)
JOINED_TOPIC = "complete-drinks-info"


def dead_letter_topic(topic: str) -> str:
    """Return the name of the dead-letter topic for malformed records from ``topic``."""
    return f"{topic}.dead-letters"
