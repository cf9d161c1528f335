"""The quality counts against their plain definitions, and clean prose of many scripts.

All texts but the sentences on human rights are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from roadpulse.llm import quality

PROSE = {
    "Hindi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है",
    "Thai": "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกันในเกียรติศักดิ์และสิทธิ ต่างมีเหตุผลและมโนธรรม และควรปฏิบัติต่อกันด้วยเจตนารมณ์แห่งภราดรภาพ",
    "Tamil": "மனிதப் பிறிவியினர் சகலரும் சுதந்திரமாகவே பிறக்கின்றனர்; அவர்கள் மதிப்பிலும், உரிமைகளிலும் சமமானவர்கள்",
    "Arabic": "يولد جميع الناس أحرارًا متساوين في الكرامة والحقوق. وقد وهبوا عقلاً وضميرًا",
    "Chinese": "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。 人人有资格享有本宣言所载的一切权利和自由",
    "French": "Tous les êtres humains naissent libres et égaux en dignité et en droits.",
}


def rejections(text: str) -> list[str]:
    return [rule.name for rule in quality.RULES if rule.rejects(quality.Text(text))]


@pytest.mark.parametrize("language", PROSE)
def test_clean_prose_of_any_script_passes(language):
    assert rejections(PROSE[language]) == []


def test_long_words_and_digits_are_rejected_in_any_script():
    assert rejections("é" + "x" * 40) == ["word_length"] and rejections("x" * 41) == ["word_length"]
    assert rejections("é 1234 5678 9012") == rejections("e 1234 5678 9012") == ["few_letters"]
    assert rejections("中 " + "x" * 60) == ["word_length"]


def test_counts_equal_their_definitions():
    draw = random.Random(8)
    parts = ["a", "b", "c", "é#", "|x", " y", "\x1cz", "中文", "\n", "\n", " ", "  ", "\t", "\r\n", "\x0b", "\x0c", " a b c ", "<", " "]
    for size in [0, 1, 2, 3, 5, 8, 13, 40] * 60:
        raw = "".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(size))
        words, text = re.findall(r"[^\x20\x09-\x0D]+", raw), quality.Text(raw)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = raw.split("\n")
        copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", raw)), copies, len(repeated)
        assert (len(text.words), text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words) == want, raw
