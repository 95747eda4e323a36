"""End-to-end jobs composed from sources, operators, tables and streams."""

from tidemark.plans.explore import explore_greatest_asset
from tidemark.plans.sandbox import sandbox_clone_delete
from tidemark.plans.users import (
    ensure_user_namespaces,
    ensure_user_namespaces_report,
    login_namespaces,
    namespace_logins,
    safe_identifier_report,
)

__all__ = [
    "ensure_user_namespaces",
    "ensure_user_namespaces_report",
    "explore_greatest_asset",
    "login_namespaces",
    "namespace_logins",
    "safe_identifier_report",
    "sandbox_clone_delete",
]
