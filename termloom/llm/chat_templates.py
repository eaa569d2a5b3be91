"""Chat templates and the allowed transitions between roles."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

ROLE_PLACEHOLDER = "{role}"


@dataclass(frozen=True)
class TurnOrder:
    """A finite-state machine whose state is the role of the previous turn.

    A valid conversation starts with a role in ``first``, uses only the transitions in ``follows``,
    and ends with a role in ``last``.
    """

    first: Collection[str]
    follows: Mapping[str, Collection[str]]
    last: Collection[str]


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a turn's text, and which of its segments the model is trained on."""

    header: str
    footer: str
    loss_on_text: bool = False
    loss_on_footer: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn formats for the known ``roles``, with ``other`` as the fallback for any other role.

    The fallback header includes the role name at ``{role}``. ``begin`` is prepended to each
    conversation. Every marker must contain one of the ``control`` strings. These are escaped in
    texts and role names, which prevents marker injection.
    """

    roles: Mapping[str, TurnFormat]
    other: TurnFormat
    control: Sequence[str]
    begin: str = ""

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.control):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if self.other.header.count(ROLE_PLACEHOLDER) != 1:
            raise ValueError(
                f"the header for other roles must hold {ROLE_PLACEHOLDER} once"
            )
        role_prefix, role_suffix = self.other.header.split(ROLE_PLACEHOLDER)
        headers = [fmt.header for fmt in self.roles.values()] + [role_prefix]
        footers = [fmt.footer for fmt in self.roles.values()] + [self.other.footer]
        for i, header in enumerate(headers):
            if any(
                other.startswith(header) for other in headers[:i] + headers[i + 1 :]
            ):
                raise ValueError(
                    f"the header {header!r} doesn't tell its role from another"
                )
        for marker in [*headers, role_suffix]:
            self._check_marker(marker, self.control)
        for marker in [*footers, role_suffix]:
            self._check_marker(marker[::-1], [token[::-1] for token in self.control])

    @staticmethod
    def _check_marker(marker: str, control_tokens: Sequence[str]) -> None:
        """Reject a marker that has no control string, or could form one with adjacent text."""
        if not any(token in marker for token in control_tokens):
            raise ValueError("every header and footer must hold a control string")
        prefixes = [
            token[:end] for token in control_tokens for end in range(1, len(token))
        ]
        if any(
            marker.endswith(prefix) or prefix.endswith(marker) for prefix in prefixes
        ):
            raise ValueError("a control string could form where a text meets a marker")


ALTERNATING_TURN_ORDER = TurnOrder(
    first=["system", "user"],
    follows={
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant", "tool"],
    },
    last=["assistant"],
)

INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnFormat("[SYS] ", " [/SYS]"),
        "user": TurnFormat("[INST] ", " [/INST]"),
        "assistant": TurnFormat("[REPLY] ", "</s>", loss_on_text=True),
    },
    other=TurnFormat("[ROLE] {role} [SAYS] ", " [/ROLE]"),
    control="<s> </s> [SYS] [/SYS] [INST] [/INST] [REPLY] [ROLE] [SAYS] [/ROLE]".split(),
)
