"""Constants for the analysis: languages, sentiment classes, sentiment keywords and country keywords."""

# Language codes that are analysed: English, Russian, Ukrainian, Polish and German.
TARGET_LANGUAGES = ("en", "ru", "uk", "pl", "de")

NEUTRAL = "neutral"
SENTIMENTS = ("positive", "negative", NEUTRAL)

# Sentiment keywords in the five target languages. The first matching sentiment takes precedence.
SENTIMENT_KEYWORDS = {
    "positive": (
        "good",
        "peace",
        "support",
        "love",
        "save",
        "help",
        "hope",
        "thank",
        "gut",
        "frieden",
        "liebe",
        "danke",
        "dobry",
        "pokój",
        "miłość",
        "мир",
        "любовь",
        "спасибо",
        "дякую",
        "слава",
        "перемога",
    ),
    "negative": (
        "war",
        "kill",
        "die",
        "hate",
        "attack",
        "bomb",
        "sad",
        "pain",
        "destroy",
        "krieg",
        "töten",
        "angriff",
        "wojna",
        "zabić",
        "atak",
        "война",
        "війна",
        "убить",
        "вбити",
        "атака",
        "бомба",
    ),
}

OTHER_COUNTRY = "Other"

# Keywords that map a free-text location to a tracked country. The first matching country takes precedence.
COUNTRY_KEYWORDS = {
    "Ukraine": ("ukrain", "україна", "украина", "kyiv", "kiev", "odesa"),
    "USA": (
        "usa",
        "united states",
        "america",
        "washington",
        "ny",
        "ca",
        "texas",
        "florida",
    ),
    "India": ("india", "bharat", "delhi", "mumbai"),
    "UK": ("uk", "united kingdom", "london", "england", "britain"),
    "Germany": ("germany", "deutschland", "berlin", "munich"),
    "France": ("france", "paris"),
    "Poland": ("poland", "polska", "warsaw", "krakow"),
    "Russia": ("russia", "moscow", "kremlin", "россия", "москва"),
}
