"""The corpus pipeline: what it packs can be read back, and a restart continues."""

import numpy as np
import pytest

import corpus_pipeline
from sluice.llm.bpe import encode, tokenizer_path


def test_sequences_hold_the_mixed_texts(spark, small, monkeypatch):
    texts = []

    def kept(spark, docs, data_dir):
        texts.extend(r.text for r in docs.select("text").collect())
        return corpus_pipeline.training_sequences(spark, docs, data_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("packing", kept)])
    rows = corpus_pipeline.run(spark, small).collect()
    assert len({(r.row, r.piece) for r in rows}) == len(rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        sequence = sequences.setdefault(r.sequence_id, [])
        assert len(sequence) == r.offset and len(r.ids) == r.length
        sequence.extend(r.ids)
    assert max(map(len, sequences.values())) <= 2048
    packed = {}
    for r in sorted(rows, key=lambda r: r.piece):
        packed.setdefault(r.row, []).extend(sequences[r.sequence_id][r.offset:r.offset + r.length])
    expected = [np.append(encode(tokenizer_path(), text or "", special=True), 0).tolist() for text in texts]
    assert sorted(packed.values()) == sorted(expected)


def test_restart_skips_finished_stages(spark, small, monkeypatch, tmp_path):
    done, run_id = [], tmp_path.parent.name + tmp_path.name

    def stage(name, fails=False):
        def apply(spark, docs, data_dir):
            done.append(name)
            if fails:
                raise RuntimeError("executor lost")
            return docs.where("doc_id > 10")
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, small, run_id)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second")])
    rows = corpus_pipeline.run(spark, small, run_id)
    assert done == ["first", "second", "second"] and rows.count() > 0
    assert corpus_pipeline.run(spark, small, run_id).count() == rows.count() and len(done) == 3
