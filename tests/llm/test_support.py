"""Tests for word tokenization, connected components and shared file utilities."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayline.execution import create_small_dataframe
from quayline.llm.support.components import connected_components
from quayline.llm.support.files import create_folder
from quayline.llm.support.words import Words
from tests.llm.corpora import components, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"a\0é \t\n ", "b" * 7, "c" * 31])).map("".join)
    )
)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    actual = [word.decode() for word in words.to_arrow().to_pylist()]
    assert actual == [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(actual))
        == len(set(zip(actual, hashes, strict=True)))
    )


def test_normalized_words_do_not_depend_on_typography():
    expected = {
        "“Don’t\u00a0go”—«now»…": "don t go now",
        None: "",
        '"Don\'t" CAFÉ': "don t café",
        "¿cafe\u0301?": "café",
        "": "",
        "ﬁne ＷＩＤＥ hy\u00adphen ze\u200bro😀width": "fine wide hyphen zero width",
        "你好，world": "你 好 world",
    }
    words = Words.normalized(pa.chunked_array([["cut off", *expected]])[1:])
    assert (
        b" ".join(words.to_arrow().to_pylist()).decode().split()
        == " ".join(expected.values()).split()
    )
    assert words.counts.tolist() == [len(text.split()) for text in expected.values()]


def test_connected_components_of_long_path_and_large_star_graphs(spark, chance):
    path = chance.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((900, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "node bigint, root bigint")
        ).collect()
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert actual == {
        node: root for node, (root, _) in expected.items() if root != node
    }


def test_create_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_folder(spark, str(tmp_path))
