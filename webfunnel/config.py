"""Tunable vocabulary of the funnel reports.

Every parameter key, literal and threshold the reports use lives here, so a
site with other custom dimensions can reuse the operators by passing its own
``FunnelConfig``. The defaults describe the telecom shop export the reports
were written for.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FunnelConfig:
    # Parameter keys read from ``event_params`` and ``user_properties``.
    session_id_key: str = "ga_session_id"
    session_number_key: str = "ga_session_number"
    page_location_key: str = "page_location"
    type_page_key: str = "type_page"
    intent_key: str = "demande_intention"
    tracking_flag_key: str = "is_id_tracking"
    tracking_id_key: str = "id_tracking"
    line_key: str = "univers_affichage"
    subline_key: str = "sous_univers"
    logged_key: str = "user_logged"

    # Event names.
    session_start_event: str = "session_start"
    page_view_event: str = "page_view"
    purchase_event: str = "purchase"
    tracking_event: str = "debug"
    first_view_events: tuple[str, ...] = ("debug", "page_view", "purchase")

    # Literals compared exactly (case and spaces matter).
    scope_lines: tuple[str, ...] = ("internet", "mobile")
    scope_sublines: tuple[str, ...] = ("fibre", "terminal")
    progress_markers: tuple[str, ...] = ("configurateur", "tunnel")
    logged_value: str = "oui"
    tracking_flag_value: str = "true"
    intent_placeholder: str = "nr"
    excluded_user_prefix: str = "00000"

    # Report thresholds and precision.
    landing_min_sessions: int = 21  # landing report keeps groups of more than 20
    first_view_min_sessions: int = 10
    landing_rate_digits: int = 1
    first_view_rate_digits: int = 2
    mean_digits: int = 2

    # Raise when a bag repeats a key that is read as a single value.
    strict: bool = False

    # Time zone of the site, for local dates and hours.
    local_time_zone: str = "Europe/Paris"

    string_param_keys: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(
            self,
            "string_param_keys",
            (
                self.page_location_key,
                self.type_page_key,
                self.intent_key,
                self.tracking_flag_key,
                self.tracking_id_key,
                self.line_key,
                self.subline_key,
            ),
        )


DEFAULT_CONFIG = FunnelConfig()
