"""The shop's accounting conventions, shared by all reports."""

from collections.abc import Sequence
from dataclasses import dataclass

# Keywords in an order's tags that identify its sales channel; each sets one flag column.
CHANNEL_WORDS = ("rever", "ownbrand", "mirakl", "choose")

# Orders from this channel appear in the monthly report but are excluded from summaries and tax returns.
EXCLUDED_CHANNEL = "choose"

# Countries listed individually in summaries, and the catch-all label for the rest.
MAIN_MARKETS = ("ES", "DE", "FR", "IT", "AT", "NL", "BE", "PT", "GB", "US")
OTHER_MARKETS = "XX"

# The shop's accounting currency.
HOME_CURRENCY = "EUR"

# The country where prices exclude tax and tax is filed by state.
SALES_TAX_COUNTRY = "US"

# Bounds of the numeric postcodes a country's VAT ranges should cover; the lower is a sentinel for "no postcode".
NO_POSTCODE = -1
LAST_POSTCODE = 999_999_999


@dataclass(frozen=True)
class Breakdown:
    """The channels and markets used to break down reports and summaries. Defaults to the shop's own."""

    channel_words: Sequence[str] = CHANNEL_WORDS
    excluded_word: str = EXCLUDED_CHANNEL
    main_markets: Sequence[str] = MAIN_MARKETS
