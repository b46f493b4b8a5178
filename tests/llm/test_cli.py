"""End-to-end tests for every corpus CLI command, using synthetic pages and conversation turns."""

import pandas as pd

from tallymart.llm.cli import main
from tests.llm.corpus import junk, prose, get_vocabulary_path


def test_commands_chain_in_place_from_html_to_packed_sequences(spark, tmp_path):
    texts = [
        prose(90, 1),
        prose(90, 1),
        f"{prose(60, 1)}\n{prose(90, 2)}",
        junk(90, 0),
        None,
    ]
    html = [
        text and "<nav>Home</nav><article><p>" + text.replace("\n", "<p>")
        for text in texts
    ]
    pd.DataFrame(
        {"doc_id": range(5), "url": "https://site.test/", "html": html}
    ).to_parquet(tmp_path / "pages")
    pd.DataFrame({"doc_id": [0], "quality": [1], "toxic": [0]}).to_parquet(
        tmp_path / "labels"
    )
    docs_path = str(tmp_path / "docs")
    label_args = ["--labels", str(tmp_path / "labels")]
    tokenizer_args = ["--tokenizer", get_vocabulary_path("byte_bpe_50k.json")]

    assert main(["extract-text", str(tmp_path / "pages"), docs_path], spark) == 0
    steps = dict.fromkeys(
        ["apply-rules", "drop-near-copies", "cut-passages", "fingerprint"], []
    )
    for command, options in (
        steps
        | {
            "score-quality": label_args,
            "score-toxicity": label_args,
            "encode": tokenizer_args,
        }
    ).items():
        assert main([command, docs_path, docs_path, *options], spark) == 0
    result = pd.read_parquet(docs_path).sort_values("doc_id")
    assert dict(zip(result.doc_id, result.text)) == {0: prose(90, 1), 2: prose(90, 2)}
    assert (
        result.fingerprint.is_unique
        and (result.toxicity_score < result.quality_score).all()
    )

    assert (
        main(
            [
                "pack",
                docs_path,
                str(tmp_path / "packed"),
                *tokenizer_args,
                "--end-id",
                "1",
                "--capacity",
                "64",
            ],
            spark,
        )
        == 0
    )
    lengths = pd.read_parquet(tmp_path / "packed").tokens.map(len) / 4
    assert lengths.max() == 64 and lengths.sum() == result.token_ids.map(
        len
    ).sum() + len(result)


def test_format_chats_splits_conversations_into_parts(spark, tmp_path):
    turns = pd.DataFrame(
        {
            "conv_id": 1,
            "turn": range(4),
            "role": ["user", "assistant"] * 2,
            "text": list("abcd"),
        }
    )
    turns.to_parquet(tmp_path / "turns")
    assert (
        main(
            [
                "format-chats",
                str(tmp_path / "turns"),
                str(tmp_path / "out"),
                "--turns-per-part",
                "2",
            ],
            spark,
        )
        == 0
    )
    assert sorted(pd.read_parquet(tmp_path / "out").text) == [
        "<s>[INST]a[/INST]b</s>",
        "<s>[INST]c[/INST]d</s>",
    ]


def test_missing_input_fails_without_writing_output(spark, tmp_path):
    assert (
        main(["fingerprint", str(tmp_path / "nowhere"), str(tmp_path / "out")], spark)
        == 1
    )
    assert not any(tmp_path.iterdir())
