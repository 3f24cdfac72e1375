"""Simple, unoptimized reference implementations for verifying operator output."""

from functools import cache

from tokenizers import Tokenizer

from kerbside.llm.tokens import Vocabulary


@cache
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(vocabulary: Vocabulary, text: str | None) -> list[int]:
    ids = (
        _tokenizer(vocabulary.definition)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
    return [*ids, vocabulary.end_id]


def reference_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids
