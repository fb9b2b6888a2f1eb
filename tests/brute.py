"""Plain-Python versions of the jobs' rules, used as test oracles.

They work row by row on pandas frames and follow the written rules of each
job directly, without sharing code with the Spark implementation.
"""

from __future__ import annotations

import hashlib
import json
import math
import re

TOKEN = re.compile(r"[^ \t\n\r\f\x0b]+")


def scan(body, key):
    """(document, status) of one file, by Python's json module."""
    if body is None:
        return None, "parse_error"
    try:
        value = json.loads(body)
    except ValueError:
        return None, "parse_error"
    if not isinstance(value, dict) or key not in value:
        return None, "missing_key"
    v = value[key]
    if not isinstance(v, str):
        return None, "bad_type"
    return v, "ok"


def n_tokens(doc):
    return len(TOKEN.findall(doc)) + 1


def tokens(text):
    return TOKEN.findall(text)


def strip(s):
    return s.strip()


def parse_template(t):
    """(status, n_slots, parts) following the slot rules."""
    i, parts, cur, names, bad = 0, [], "", [], False
    while i < len(t):
        c = t[i]
        if t.startswith("{{", i):
            cur += "{"
            i += 2
        elif t.startswith("}}", i):
            cur += "}"
            i += 2
        elif c == "{":
            j = t.find("}", i + 1)
            if j < 0:
                bad = True
                break
            names.append(t[i + 1 : j])
            parts.append(cur)
            cur = ""
            i = j + 1
        elif c == "}":
            bad = True
            break
        else:
            cur += c
            i += 1
    parts.append(cur)
    if bad:
        return "bad_syntax", 0, None
    if any(n != "document" for n in names):
        return "unknown_slot", len(names), parts
    if not names:
        return "no_slot", 0, parts
    return "ok", len(names), parts


def render(template, doc):
    if doc is None:
        return None
    return doc.join(parse_template(template)[2])


def chat_prompt(rendered):
    return "<bos><start_of_turn>user\n" + strip(rendered) + "<end_of_turn>\n"


def training_text(rendered, summary):
    return chat_prompt(rendered) + "<start_of_turn>model\n" + strip(summary) + "<end_of_turn>\n"


def lead3(doc):
    runs = [r.strip(" ") for r in re.findall(r"[^.!?\n]+", doc)]
    lines = [r[:48].rstrip(" ") for r in runs if r][:3]
    return "\n".join("- " + x for x in lines)


def completion(generated, prompt):
    return strip(generated[len(prompt) :]) if len(generated) > len(prompt) else ""


def audit(text):
    lines = [strip(x) for x in text.split("\n")]
    lines = [x for x in lines if x and x not in ("<요약 결과>", "</요약 결과>")]
    n = len(lines)
    md = any(("**" in x or "__" in x or "`" in x or x.startswith("#") or re.search(r"\[[^\]]*\]\([^)]*\)", x)) for x in lines)
    three, dash, short = n == 3, all(x.startswith("- ") for x in lines), all(len(x) <= 50 for x in lines)
    return {
        "n_lines": n,
        "three_lines": three,
        "dash_led": dash,
        "short_lines": short,
        "no_markdown": not md,
        "passes": three and dash and short and not md,
    }


def pair_ids(rows):
    """[(pair_id, document, summary, occurrence)] for (document, summary) rows."""
    seen, out = {}, []
    for d, s in rows:
        h = hashlib.sha256(((d if d is not None else "\0") + "\x1f" + (s if s is not None else "\0")).encode()).hexdigest()
        k = seen.get((d, s), 0) + 1
        seen[(d, s)] = k
        out.append((f"{h}-{k}", d, s, k))
    return out


def split(ids, test_size=0.2, seed=42):
    order = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
    k = math.ceil(test_size * len(order))
    return {i: ("valid" if r < k else "train") for r, i in enumerate(order)}


def bigram_loss(train_tokens, valid_tokens):
    from collections import Counter

    c2, c1 = Counter(), Counter()
    for t in train_tokens:
        for a, b in zip(t, t[1:]):
            c2[(a, b)] += 1
            c1[a] += 1
    v = len({b for (_, b) in c2}) + 1
    total, n = 0.0, 0
    for t in valid_tokens:
        for a, b in zip(t, t[1:]):
            total += -math.log((c2[(a, b)] + 1) / (c1[a] + v))
            n += 1
    return n, (round(total / n, 6) if n else None)


def running_best(losses):
    """(improved flags, index of best) for losses in order."""
    best, flags = math.inf, []
    for x in losses:
        ok = x is not None and not (isinstance(x, float) and math.isnan(x)) and x < best
        if ok:
            best = x
        flags.append(ok)
    last = max((i for i, f in enumerate(flags) if f), default=None)
    return flags, last
