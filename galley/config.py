"""Constants of the catering job, gathered in one frozen object.

Every job takes a :class:`CateringConfig`; the defaults are the values the order
service and the kitchen expect.  Override fields with ``dataclasses.replace``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CateringConfig:
    # Days between the cycle date and the service day it orders for.
    lead_days: int = 4
    # Cycle date used when a job is run without one: the day the landed
    # catalogue, order and reply pages were fetched for.
    as_of: dt.date = dt.date(2024, 10, 20)
    # Order category per booking order_type; any other value, null included, is "Ekstra".
    categories: tuple[tuple[int, str], ...] = ((1, "Sola"), (3, "Prepaid"), (5, "Crew"))
    other_category: str = "Ekstra"
    # The seat-sale category, the only one that receives extra meals.
    seat_sale_category: str = "Sola"
    # Product id, as text, of the crew meal; its lines need a calendar resource.
    crew_code: str = "318058"
    # Order documents: customer, language and currency of the order service.
    lead_customer_id: int = 307480
    language: str = "fo"
    currency_code: str = "DKK"
    order_ref_prefix: str = "MealOrder_"
    # Text templates of order lines and documents.
    line_text_suffix: str = " (flogmatur)"
    create_title_prefix: str = "Meal Order for "
    patch_title_prefix: str = "Flight Meals for "
    flights_title_infix: str = " - Flights: "
    # Calendar slots: the order's resource spans 07:00-21:00, a line's item 08:00-20:00.
    resource_start: str = "T07:00:00Z"
    resource_end: str = "T21:00:00Z"
    item_start: str = "T08:00:00Z"
    item_end: str = "T20:00:00Z"
    # Calendar ids of the meal resource, and guests on create and on patch.
    calendar_id: int = 5
    calendar_resource_id: int = 55
    calendar_category_id: int = 21
    create_guests: int = 5
    patch_guests: int = 1

    @property
    def category_order_desc(self) -> tuple[str, ...]:
        """The four categories in descending binary order, as demand is sorted."""
        names = {name for _, name in self.categories} | {self.other_category}
        return tuple(sorted(names, reverse=True))


DEFAULT_CONFIG = CateringConfig()
