"""Select the DOM subtrees of a page to keep, using statistics from its site's style tree."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from operator import add, or_
from typing import NamedTuple, TypeVar

from quayside.llm.markup import Role
from quayside.operators.tasks import register_pickle_by_value

Value = TypeVar("Value")

_ATTENUATION = 0.9
# Novelty floor, so an article repeated on every page of a site still outweighs short unique text.
_MIN_NOVELTY = 0.05
_DECLARED_CONTENT_BONUS = 3
# Minimum fraction of the heaviest container's weight for another to count as substantial.
_MIN_SUBSTANTIAL_SHARE = 0.2
_MAX_BYLINE_LENGTH = 50


class SiteNode(NamedTuple):
    """A page node with statistics aggregated over all pages of the site that contain it.

    Nodes of the same ``kind`` share a label path from the root. ``presentation`` is the entropy
    of the node's ``styles``, and ``novelty`` is one minus the entropy of its text. ``chars`` and
    ``blocks`` are per-page averages for its own text, excluding descendants.
    """

    parent: int
    kind: int
    role: int
    styles: int
    presentation: float
    novelty: float
    link_share: float
    chars: float
    blocks: float

    @property
    def content_importance(self) -> float:
        """Novelty discounted by link density. Headlines are exempt, as they may be self-links."""
        return self.novelty * (1 if self.role & Role.HEADLINE else 1 - self.link_share)

    @property
    def weight(self) -> float:
        """Non-link character count weighted by novelty, used to locate the article."""
        return self.chars * (1 - self.link_share) * max(self.novelty, _MIN_NOVELTY)


def nodes_to_keep(nodes: Sequence[SiteNode], threshold: float) -> list[bool]:
    """Flag the nodes whose own text belongs to the article. Parents must precede their children.

    Entropy alone cannot separate an article from comments and gives no signal for a single page.
    Subtrees marked up as boilerplate are therefore removed first, along with sections the site
    appends to its articles. The container with the most important text becomes the article body,
    and the article spans from its headline to the end of that body. Within this range, subtrees
    with an importance below ``threshold`` times the body's are pruned.
    """
    content_roles = _propagate_down(
        nodes, [node.role & (Role.ARTICLE | Role.MAIN) for node in nodes], or_
    )
    is_boilerplate = _flag_boilerplate(nodes, content_roles)
    weights = [
        0 if excluded else node.weight for node, excluded in zip(nodes, is_boilerplate)
    ]
    is_boilerplate = list(
        map(or_, is_boilerplate, _flag_trailing_sections(nodes, weights, threshold))
    )
    weights = [
        0 if excluded else weight for weight, excluded in zip(weights, is_boilerplate)
    ]
    has_novel_text = any(
        node.chars and node.content_importance >= threshold for node in nodes
    )
    if not any(weights) or not (
        has_novel_text or any(role & Role.ARTICLE for role in content_roles)
    ):
        return [False] * len(nodes)

    containers = _assign_containers(nodes)
    bodies = _find_body_containers(nodes, containers, weights, content_roles)
    body_nodes = [
        idx for idx, container in enumerate(containers) if container in bodies
    ]
    min_importance = (
        threshold * nodes[max(body_nodes, key=weights.__getitem__)].content_importance
    )
    contains_body = _propagate_up(
        nodes, [idx in bodies for idx in range(len(nodes))], or_
    )
    is_noise = [
        excluded or (importance < min_importance and not required)
        for excluded, importance, required in zip(
            is_boilerplate, composite_importance(nodes), contains_body
        )
    ]
    is_noise = _propagate_down(nodes, is_noise, or_)
    in_article = _flag_article_nodes(nodes, containers, bodies, contains_body, is_noise)
    return [inside and not noise for inside, noise in zip(in_article, is_noise)]


def composite_importance(nodes: Sequence[SiteNode]) -> list[float]:
    """Return the importance of each subtree, from 0 to 1.

    The score is the length-weighted mean importance of the node's text and child subtrees,
    boosted by its presentation entropy. The entropy counts for more as the style count grows.
    """
    chars = [node.chars for node in nodes]
    weighted_chars = [node.chars * node.content_importance for node in nodes]
    composite = [0.0] * len(nodes)
    for idx, node in reversed(list(enumerate(nodes))):
        mean_importance = weighted_chars[idx] / chars[idx] if chars[idx] else 0.0
        style_boost = (1 - _ATTENUATION ** (node.styles - 1)) * node.presentation
        composite[idx] = mean_importance + (1 - mean_importance) * style_boost
        if idx:
            chars[node.parent] += chars[idx]
            weighted_chars[node.parent] += chars[idx] * composite[idx]
    return composite


def _flag_boilerplate(
    nodes: Sequence[SiteNode], content_roles: list[int]
) -> list[bool]:
    """Flag subtrees marked up as boilerplate, unless they wrap the article.

    An element wraps the article if it contains most of the text and the headline. On a page with
    no headline, it must instead contain other boilerplate or be a form containing prose.
    """
    subtree_roles = _propagate_up(nodes, [node.role for node in nodes], or_)
    weights = _propagate_up(nodes, [node.weight for node in nodes], add)
    descendant_roles = [0] * len(nodes)
    for node, roles in zip(nodes[1:], subtree_roles[1:]):
        descendant_roles[node.parent] |= roles

    def is_boilerplate(
        node: SiteNode, nested_roles: int, weight: float, in_content: int
    ) -> bool:
        fallback_role = Role.PROSE if node.role & Role.FORM else Role.FURNITURE
        wraps_article = weight > weights[0] / 2 and nested_roles & (
            subtree_roles[0] & Role.HEADLINE or fallback_role
        )
        if wraps_article or (node.role | nested_roles) & Role.MAIN:
            return False
        if node.role & Role.HEADER and not in_content:
            roles = (node.role | nested_roles) & (Role.HEADLINE | Role.FURNITURE)
            return not (node.parent and roles == Role.HEADLINE)
        return bool(node.role & Role.FURNITURE)

    return _propagate_down(
        nodes,
        list(map(is_boilerplate, nodes, descendant_roles, weights, content_roles)),
        or_,
    )


def _flag_trailing_sections(
    nodes: Sequence[SiteNode], weights: list[float], threshold: float
) -> list[bool]:
    """Flag sections after the title and text that have a template heading or bylined entries."""
    subtree_weights = _propagate_up(nodes, list(weights), add)
    subtree_roles = _propagate_up(nodes, [node.role for node in nodes], or_)
    children = defaultdict(list)
    for idx, node in enumerate(nodes):
        children[node.parent].append(idx)

    def has_byline(entry: int) -> bool:
        parts = [nodes[child] for child in children[entry]]
        if (
            len(parts) < 2
            or nodes[entry].role & Role.PROSE
            or parts[0].role & Role.HEADING
        ):
            return False
        return 0 < parts[0].chars < min(_MAX_BYLINE_LENGTH, subtree_weights[entry] / 2)

    title_role = subtree_roles[0] & Role.HEADLINE or Role.HEADING
    is_trailing = []
    is_after_title = False
    preceding_weight = 0.0
    for idx, (node, weight) in enumerate(zip(nodes, weights)):
        headings = [
            child for child in children[idx][:1] if nodes[child].role & Role.HEADING
        ]
        entries = children[idx][len(headings) :]
        is_section = (
            (node.kind == idx or node.role & Role.UNNAMED)
            and not node.role & (Role.PROSE | Role.ARTICLE)
            and not subtree_roles[idx] & (Role.HEADLINE | Role.MAIN)
        )
        has_template_heading = any(
            nodes[heading].novelty < threshold for heading in headings
        )
        is_list = len({nodes[i].kind for i in entries}) == 1 and all(
            map(has_byline, entries)
        )
        follows_text = preceding_weight > _MIN_SUBSTANTIAL_SHARE * subtree_weights[idx]
        is_trailing.append(
            bool(is_section and follows_text and (has_template_heading or is_list))
        )
        if weight and node.novelty >= threshold:
            preceding_weight += weight if is_after_title else 0
            is_after_title = is_after_title or bool(node.role & title_role)
    return _propagate_down(nodes, is_trailing, or_)


def _assign_containers(nodes: Sequence[SiteNode]) -> list[int]:
    """Map each node to its layout container. Repeated leaf cells are treated like prose."""
    kind_counts = Counter(node.kind for node in nodes)
    parents = {node.parent for node in nodes}
    containers: list[int] = []
    for idx, node in enumerate(nodes):
        is_cell = (
            kind_counts[node.kind] > 1 and idx not in parents and node.blocks < 1.5
        )
        containers.append(
            containers[node.parent] if node.role & Role.PROSE or is_cell else idx
        )
    return containers


def _find_body_containers(
    nodes: Sequence[SiteNode],
    containers: list[int],
    weights: list[float],
    content_roles: list[int],
) -> set[int]:
    """Return the container holding the article body, or several if it is split into sections."""
    headline_containers = {
        idx for idx, node in zip(containers, nodes) if node.role & Role.HEADLINE
    }
    weights_by_kind: dict[int, Counter[int]] = defaultdict(Counter)
    for idx, weight in zip(containers, weights):
        if weight:
            num_signals = (idx in headline_containers) + content_roles[idx].bit_count()
            weights_by_kind[nodes[idx].kind][idx] += (
                weight * _DECLARED_CONTENT_BONUS**num_signals
            )
    for kind, group in weights_by_kind.items():
        if nodes[kind].role & (Role.UNNAMED | Role.ARTICLE):
            min_weight = _MIN_SUBSTANTIAL_SHARE * max(group.values())
            weights_by_kind[kind] = Counter(
                {idx: weight for idx, weight in group.items() if weight >= min_weight}
            )

    heaviest = max(weights_by_kind.values(), key=Counter.total)
    # Repeated containers of one kind after a substantial text are comments, regardless of length.
    first_idx, min_weight = min(heaviest), _MIN_SUBSTANTIAL_SHARE * heaviest.total()
    article_candidates = [
        group
        for group in weights_by_kind.values()
        if len(group) == 1 < len(heaviest)
        and min(group) < first_idx
        and group.total() >= min_weight
    ]
    bodies = max(article_candidates, key=Counter.total, default=heaviest)
    # Siblings of similar weight under one headline form a single article, e.g. lead and body.
    parents = headline_containers & {nodes[idx].parent for idx in bodies}
    min_sibling_weight = bodies.total() / 2
    return set(bodies).union(
        idx
        for group in weights_by_kind.values()
        for idx, weight in group.items()
        if nodes[idx].parent in parents and weight >= min_sibling_weight
    )


def _flag_article_nodes(
    nodes: Sequence[SiteNode],
    containers: list[int],
    bodies: set[int],
    contains_body: list[bool],
    is_noise: list[bool],
) -> list[bool]:
    """Flag the bodies, any enclosing article element, and nodes from the headline to their end."""
    is_article_root = [
        idx in bodies or (has_body and bool(node.role & Role.ARTICLE))
        for idx, (node, has_body) in enumerate(zip(nodes, contains_body))
    ]
    article_nodes = [
        idx
        for idx, inside in enumerate(_propagate_down(nodes, is_article_root, or_))
        if inside
    ]
    headings = [
        idx
        for idx in range(article_nodes[-1] + 1)
        if nodes[idx].role & Role.HEADING and not is_noise[idx]
    ]
    body_headings = [
        idx for idx in headings if containers[idx] and contains_body[containers[idx]]
    ]
    headlines = [
        idx for idx in headings if nodes[idx].role & Role.HEADLINE
    ] or body_headings[:1]
    span = range(min([article_nodes[0], *headlines[-1:]]), article_nodes[-1] + 1)
    # Include prose that shares the headline's container, unless that container is the page root.
    headline_containers = {containers[idx] for idx in headlines[-1:]} - {0}
    return [
        idx in span or container in headline_containers
        for idx, container in enumerate(containers)
    ]


def _propagate_down(
    nodes: Sequence[SiteNode],
    values: list[Value],
    combine: Callable[[Value, Value], Value],
) -> list[Value]:
    for idx in range(1, len(nodes)):
        values[idx] = combine(values[nodes[idx].parent], values[idx])
    return values


def _propagate_up(
    nodes: Sequence[SiteNode],
    values: list[Value],
    combine: Callable[[Value, Value], Value],
) -> list[Value]:
    for idx in range(len(nodes) - 1, 0, -1):
        values[nodes[idx].parent] = combine(values[nodes[idx].parent], values[idx])
    return values


register_pickle_by_value(__name__)
