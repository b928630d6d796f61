"""Language, toxicity and quality on texts made up for the tests, by held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.language import CrossParser, bit_limits, identify_language, reference_texts
from cohortlens.llm.queries import keep_known_languages
from cohortlens.llm.quality_classifier import add_form, estimate_prior, learn_quality, score_quality
from cohortlens.llm.toxicity import labelled_sample, letter_model, restore, score_toxicity
from tests.llm.conftest import ODD

SYLLABLES = {"aa": "ka lo mi ra tu".split(), "bb": "schw ing ert zen ob".split()}


def prose(lang, seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_phrases_are_the_longest_matches():
    text, reference = "abcabxcab", "xabcab"
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in reference:
            end += 1
        phrases, at = phrases + 1, end
    bits, letters = CrossParser((("r", reference),)).bits([text])
    assert np.isclose(bits[0, 0] * len(text), phrases * np.log2(len(reference) + 1)) and letters[0] == len(text)


def test_rare_letters_are_told_apart():
    # Two made-up scripts of hundreds of letters each, more than have codes of their own.
    first, second = ("".join(map(chr, range(start, start + 300))) for start in (0x4E00, 0x5E00))
    parser = CrossParser((("a", "latin text too " + first), ("b", second)))
    bits, letters = parser.bits([first[40:90], second[200:250], "latin text"])
    assert bits.argmin(axis=1).tolist() == [0, 1, 0] and letters.tolist() == [50, 50, 9]
    assert np.isclose(bits[0, 0] * 50, np.log2(len(parser._spell(parser._squeeze(parser.codes[[ord(c) for c in "latin text too " + first]]))) + 1))


def test_references_come_from_whole_distinct_texts(make_docs):
    # One text has many copies, and every text opens in another language.
    docs = make_docs([(i, "zz " * 300 + prose("aa", 0 if i % 2 else i, 400), "aa") for i in range(200)])
    reference = reference_texts(docs, documents=50, chars=200)["aa"]
    assert 25 * 200 < len(reference) < 110 * 200 and reference.count("zz") * 3 < len(reference) / 2


def test_languages(make_docs):
    docs = make_docs([(i, prose(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 30)])
    references = reference_texts(docs.filter("doc_id < 40"))
    found = identify_language(docs.filter("doc_id >= 40").withColumn("lang_pred", F.lit("old")), references)
    assert found.filter("lang = lang_pred").count() == 20
    odd = {r.doc_id: r for r in identify_language(make_docs(ODD), references).collect()}
    assert all((odd[i].lang_pred, odd[i].lang_score) == ("und", 0) for i in (1, 2, 3))
    assert identify_language(make_docs(ODD), {}).filter("lang_pred = 'und'").count() == len(ODD)
    assert reference_texts(make_docs([])) == {}


def test_only_learned_languages_stay(make_docs):
    # Random letters and the third language are made up for the test.
    rng = random.Random(2)
    clean = [(i, prose(lang, i, 5 if i % 10 < 2 else 60), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    noise = [(1000 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)), None) for i in range(5)]
    other = [(2000 + i, " ".join("".join(rng.choices("py vex qo jad wul".split(), k=3)) for _ in range(40)), None) for i in range(5)]
    kept = keep_known_languages(make_docs(clean + noise + other)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(300))


def test_limits_count_all_labelled_text(make_docs):
    references = {lang: prose(lang, 1) for lang in ("aa", "bb")}
    texts = [prose("aa", i, 5 + i % 400) for i in range(700)]
    limits = bit_limits(make_docs([(i, text, "aa") for i, text in enumerate(texts + texts[:50])]), references)
    parser = CrossParser(tuple(references.items()))
    for power, limit in limits["aa"].items():
        size = 1 << power
        pieces = [t[at:at + size] for t in texts for at in range(0, len(t) - size + 1, size)]
        median, decile = np.percentile(parser.bits(pieces)[0].min(axis=1), [50, 90])
        assert limit == pytest.approx(max(median + 6 * (decile - median), 2.5 * median))
    assert set(limits) == {"aa"} and {3, 9, 10} <= set(limits["aa"])


def test_disguised_words_are_restored(make_docs):
    model = letter_model(make_docs([(1, "the idiot is an idiot and a moron said the stupid person " * 50)]))
    for written in ("1d10t", "idiiiiot", "i d i o t", "i.d.i.o.t", "id-iot", "!diot"):
        assert restore(written, model) == "idiot"
    assert restore("st*pid", model) == "stupid"


def test_toxicity(spark, make_docs):
    insult = ["idiot", "1d10t", "i d i o t", "IDIIIIOT"]
    docs = make_docs([(i, prose("aa", i) + (f" you {insult[i % 4 if i > 450 else 0]}" if i % 5 == 0 else " you see")) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(450)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    scored = score_toxicity(docs, labelled_sample(docs, labels, "toxic")).filter("doc_id >= 450")
    assert scored.filter("(toxicity >= 0.3) = (doc_id % 5 = 0)").count() == 150
    none = labelled_sample(docs, labels.filter("false"), "toxic")
    assert score_toxicity(make_docs(ODD), none).filter("toxicity < 0.01").count() == len(ODD)
    assert score_toxicity(make_docs([]), none).count() == 0


def test_disguised_insults_are_scored(spark, make_docs):
    # Insults and their disguises are made up for the test.
    plain = [(i, prose("aa", i) + (f" you {('idiot', 'scum', 'a ass')[i // 5 % 3]} there" if i % 5 == 0 else " you see there")) for i in range(600)]
    written = ["!diot", "idio+", "!diot!", "a$$", "idiiot", "i d i o t.", "s c u m,", "i  d  i  o  t", "id iot", "i di ot", "1d iot."]
    docs = make_docs(plain + [(1000 + i, f"{prose('aa', i)} you {w} there") for i, w in enumerate(written)] + [(2000, prose("aa", 7) + " you see! there")])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in score_toxicity(docs, labelled_sample(docs, labels, "toxic")).filter("doc_id >= 1000").collect()}
    assert [w for i, w in enumerate(written) if scored[1000 + i] < 0.3] == []
    assert scored[2000] < 0.3


def test_quality(spark, make_docs):
    junk = lambda i: " ".join(w.upper() + "$$$" for w in prose("aa", i).split())
    docs = make_docs([(i, junk(i) if i % 4 == 0 else prose("aa", i)) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    docs, odd = add_form(docs), add_form(make_docs(ODD))
    weights = learn_quality(docs, labels)
    scored = score_quality(docs, weights)
    assert scored.filter("doc_id >= 300 and (quality_score >= 0.5) = (doc_id % 4 <> 0)").count() == 100
    assert score_quality(odd, weights).filter("quality_score between 0 and 1").count() == len(ODD)
    assert learn_quality(docs, labels.filter("false")) is None
    assert score_quality(odd, None).filter("quality_score = 0.5").count() == len(ODD)
    good, others = (np.stack([np.frombuffer(r.form, np.float32) for r in docs.filter(c).collect()]).astype(float) for c in ("doc_id % 4 <> 0", "true"))
    assert abs(estimate_prior(docs, good, others) - 0.75) < 0.05
