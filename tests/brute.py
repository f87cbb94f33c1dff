"""Plain-Python versions of the LoF selection and gene-sample counting, for cross-checks.

They read the raw tables with pandas and follow the rules step by step,
line by line, with no Spark involved.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pandas as pd

from lofspark.functions.terms import CONSEQUENCE_ORDER, LOF_FILTER_NAMES, REPAIR_PREFIXES

NAME = re.compile(r"_c([^_]+)_b([0-9]+)_v([0-9]+)\.[^_]*$")
REPAIR = re.compile(",(?=(?:" + "|".join(re.escape(t) for t in REPAIR_PREFIXES + LOF_FILTER_NAMES) + "))")
RANK = {t: i for i, t in enumerate(CONSEQUENCE_ORDER)}


def load(folder, kind="vcf"):
    rec = pd.read_parquet(os.path.join(folder, f"{kind}_records.parquet")).drop_duplicates(["shard_file", "line_no"])
    hd = pd.read_parquet(os.path.join(folder, f"{kind}_headers.parquet"))
    return rec, hd


def rosters(hd):
    out = {}
    for r in hd[hd.line.str.startswith("#CHROM")].itertuples():
        out[r.shard_file] = r.line.split("\t")[9:]
    return out


def field_names(hd):
    out = {}
    for r in hd[hd.line.str.startswith("##INFO=<ID=vep,")].itertuples():
        m = re.search(r"^.*Format: (.*?)\">?\s*$", r.line)
        if m:
            out[r.shard_file] = m.group(1).lower().split("|")
    return out


def used_lines(rec):
    parts = rec.shard_file.str.extract(NAME.pattern)
    rec = rec.assign(c=parts[0], b=parts[1].astype(int), v=parts[2].astype(int))
    top = rec.groupby(["c", "b"]).v.transform("max")
    cur = rec[(rec.v == top) & rec["format"].notna() & rec["calls"].notna()].copy()
    cur["variant_id"] = cur.chrom.str.replace("^chr", "", regex=True) + ":" + cur.pos.astype(str) + ":" + cur.ref + ":" + cur.alt
    cur = cur.sort_values(["variant_id", "shard_file", "line_no"])
    return cur.drop_duplicates("variant_id", keep="first")


def _tier(rec):
    if rec["lof"] == "HC" and rec["lof_flags"] == "":
        return 0
    return {"HC": 1, "OS": 2, "LC": 3}.get(rec["lof"], 4)


def _pp(rec):
    label = None
    text = rec.get("polyphen", "")
    t = re.sub(r"\)$", "", text)
    parts = t.split("(", 1)
    if len(text) > 0 and len(parts) == 2:
        label = parts[0]
    return {"probably_damaging": 0, "possibly_damaging": 1, "benign": 2}.get(label, 3)


def lof_rows(folder, kind="vcf"):
    rec, hd = load(folder, kind)
    names = field_names(hd)
    out = []
    for r in used_lines(rec).itertuples():
        if r.filter != "PASS":
            continue
        m = re.search(r"(?:^|;)vep=([^;]*)", r.info)
        if not m:
            continue
        recs = [x.split("|") for x in REPAIR.sub(";", m.group(1)).split(",")]
        if any(len(x) != 45 for x in recs):
            continue
        fl = names[r.shard_file]
        best = {}
        for i, x in enumerate(recs):
            d = dict(zip(fl, x))
            if d["feature_type"] != "Transcript" or d["canonical"] != "YES":
                continue
            ranks = [RANK[t] for t in d["consequence"].split("&") if t in RANK]
            d["msc"] = CONSEQUENCE_ORDER[min(ranks)] if ranks else None
            key = (_tier(d), min(ranks) if ranks else 10**6, _pp(d), i)
            g = d["symbol"]
            if g not in best or key < best[g][0]:
                best[g] = (key, d)
        for g, (_, d) in best.items():
            if d["lof"] == "HC" and d["lof_flags"] == "" and d["symbol_source"] == "HGNC":
                out.append(
                    dict(
                        variant_id=r.variant_id, gene_symbol=g, chrom=r.variant_id.split(":")[0], pos=r.pos,
                        transcript_id=d["feature"], most_severe_consequence=d["msc"], hgvsc=d["hgvsc"],
                        shard_file=r.shard_file, line_no=r.line_no, calls=r.calls, format=r.format,
                    )
                )
    return out


def call_class(call):
    g = call.split(":")[0]
    parts = re.split(r"[/|]", g)
    try:
        ints = [int(p) for p in parts]
    except ValueError:
        return "no_call"
    if min(ints) != max(ints):
        return "het"
    return "hom_alt" if ints[0] > 0 else "ref"


def gene_sample_counts(folder):
    rec, hd = load(folder)
    ros = rosters(hd)
    chrom_roster = {}
    for shard in sorted(ros):
        c = NAME.search(shard).group(1)
        chrom_roster.setdefault(c, ros[shard])
    counts = defaultdict(lambda: [0, 0, 0])
    genes = set()
    for row in lof_rows(folder):
        c, g = row["chrom"], row["gene_symbol"]
        genes.add((c, g))
        names = ros[row["shard_file"]]
        calls = row["calls"].split("\t")
        cls = {names[k]: call_class(calls[k]) for k in range(min(len(names), len(calls)))}
        for s in chrom_roster[c]:
            k = cls.get(s, "no_call")
            cell = counts[(c, g, s)]
            cell[0] += k == "hom_alt"
            cell[1] += k == "het"
            cell[2] += k != "no_call"
    out = {}
    for c, g in genes:
        for s in chrom_roster[c]:
            out[(c, g, s)] = tuple(counts[(c, g, s)])
    return out


def redelivery_diff(folder):
    rec, _ = load(folder)
    parts = rec.shard_file.str.extract(NAME.pattern)
    rec = rec.assign(c=parts[0], b=parts[1].astype(int), v=parts[2].astype(int))
    rec["variant_id"] = rec.chrom.str.replace("^chr", "", regex=True) + ":" + rec.pos.astype(str) + ":" + rec.ref + ":" + rec.alt
    out = set()
    for (c, b), g in rec.groupby(["c", "b"]):
        vs = sorted(g.v.unique(), reverse=True)
        if len(vs) < 2:
            continue
        new, old = g[g.v == vs[0]].sort_values("line_no"), g[g.v == vs[1]].sort_values("line_no")

        def occ(df):
            seen, res = defaultdict(int), {}
            for r in df.itertuples():
                seen[r.variant_id] += 1
                res[(r.variant_id, seen[r.variant_id])] = r
            return res

        n, o = occ(new), occ(old)
        cols = ["filter", "qual", "info", "format", "calls"]
        for key in set(n) | set(o):
            a, z = n.get(key), o.get(key)
            if z is None:
                out.add((c, int(b), key[0], key[1], "added", None, a.filter))
            elif a is None:
                out.add((c, int(b), key[0], key[1], "removed", z.filter, None))
            elif any((getattr(a, x) if pd.notna(getattr(a, x)) else None) != (getattr(z, x) if pd.notna(getattr(z, x)) else None) for x in cols):
                out.add((c, int(b), key[0], key[1], "changed", z.filter, a.filter))
    return out


def _chrom_rosters(ros):
    out = {}
    for shard in sorted(ros):
        out.setdefault(NAME.search(shard).group(1), ros[shard])
    return out


def sample_call_rate(folder):
    rec, hd = load(folder)
    ros = rosters(hd)
    croster = _chrom_rosters(ros)
    sites = defaultdict(int)
    called = defaultdict(int)
    for r in used_lines(rec).itertuples():
        c = r.variant_id.split(":")[0]
        sites[c] += 1
        names = ros.get(r.shard_file, [])
        calls = r.calls.split("\t")
        ok = {names[k] for k in range(min(len(names), len(calls))) if call_class(calls[k]) != "no_call"}
        for s in croster.get(c, []):
            called[(c, s)] += s in ok
    out = {}
    for c, samples in croster.items():
        for s in samples:
            n = sites.get(c, 0)
            out[(c, s)] = (n, called[(c, s)], called[(c, s)] / n if n else None)
    return out


def sparse_nonref(folder):
    rec, hd = load(folder)
    ros = rosters(hd)
    out = set()
    for r in used_lines(rec).itertuples():
        names = ros.get(r.shard_file, [])
        calls = r.calls.split("\t")
        for k in range(min(len(names), len(calls))):
            cls = call_class(calls[k])
            if cls != "ref":
                out.add((r.variant_id, names[k], cls, calls[k].split(":")[0]))
    return out


def sample_sex_check(folder, y_min=0.5, x_het_max=0.05):
    rec, hd = load(folder)
    ros = rosters(hd)
    croster = _chrom_rosters(ros)
    used = used_lines(rec)
    used = used[used.variant_id.str.split(":").str[0].isin(["X", "Y"])]
    sites = {"X": 0, "Y": 0}
    called = defaultdict(int)
    het = defaultdict(int)
    for r in used.itertuples():
        c = r.variant_id.split(":")[0]
        sites[c] += 1
        names = ros.get(r.shard_file, [])
        calls = r.calls.split("\t")
        cls = {names[k]: call_class(calls[k]) for k in range(min(len(names), len(calls)))}
        for s in set(croster.get("X", [])) | set(croster.get("Y", [])):
            k = cls.get(s, "no_call")
            called[(c, s)] += k != "no_call"
            het[(c, s)] += k == "het"
    out = {}
    for s in set(croster.get("X", [])) | set(croster.get("Y", [])):
        xc, yc = called[("X", s)], called[("Y", s)]
        xr = het[("X", s)] / xc if xc else None
        yr = yc / sites["Y"] if sites["Y"] else None
        if yr is not None and xr is not None and yr >= y_min and xr <= x_het_max:
            sex = "XY"
        elif yr is not None and xr is not None and yr < y_min and xr > x_het_max:
            sex = "XX"
        else:
            sex = "check"
        out[s] = (sites["X"], xc, het[("X", s)], sites["Y"], yc, sex)
    return out


def carrier_reports(folder):
    """(knockouts, multi-het carriers, per-variant carriers) from the LoF rows and their calls."""
    rec, hd = load(folder)
    ros = rosters(hd)
    croster = _chrom_rosters(ros)
    hom = defaultdict(set)
    het = defaultdict(list)
    carriers = {}
    for row in lof_rows(folder):
        c, g, v = row["chrom"], row["gene_symbol"], row["variant_id"]
        names = ros[row["shard_file"]]
        calls = row["calls"].split("\t")
        cls = {names[k]: call_class(calls[k]) for k in range(min(len(names), len(calls)))}
        het_s = sorted(s for s, k in cls.items() if k == "het")
        hom_s = sorted(s for s, k in cls.items() if k == "hom_alt")
        n_called = sum(1 for k in cls.values() if k != "no_call")
        carriers[(v, g)] = (het_s, hom_s, n_called)
        on_roster = set(croster[c])
        for s in hom_s:
            if s in on_roster:
                hom[(c, g, s)].add(v)
        for s in het_s:
            if s in on_roster:
                het[(c, g, s)].append(v)
    knockouts = {k: (len(v), sorted(v)) for k, v in hom.items()}
    multi = {k: (len(v), sorted(v)) for k, v in het.items() if len(v) >= 2 and k not in hom}
    return knockouts, multi, carriers


ORDER = [str(i) for i in range(1, 23)] + ["X", "Y"]


def shared_positional(hd):
    croster = _chrom_rosters(rosters(hd))
    chroms = sorted(croster, key=lambda c: (ORDER.index(c) if c in ORDER else 99, c))
    ref = croster[chroms[0]]
    return [s for k, s in enumerate(ref) if all(k < len(croster[c]) and croster[c][k] == s for c in chroms)]


def genome_outputs(folder, people=None):
    """(per-person burden, genome-wide gene summary) on positionally shared samples, or on ``people``."""
    import math

    _, hd = load(folder)
    shared = shared_positional(hd) if people is None else people
    counts = gene_sample_counts(folder)
    burden = {s: [0, 0, 0, 0] for s in shared}
    genes = defaultdict(lambda: [0, 0, 0, 0])
    keys = {(c, g) for (c, g, _) in counts}
    for (c, g, s), (hom, het, defined) in counts.items():
        if s not in burden:
            continue
        b = burden[s]
        b[0] += hom == 0 and het > 0
        b[1] += hom > 0
        b[2] += het + hom
        b[3] += defined
        x = genes[(c, g)]
        x[0] += defined > 0 and hom + het == 0
        x[1] += het > 0 and hom == 0
        x[2] += hom > 0
        x[3] += defined > 0
    summary = {}
    for k in keys:
        no, het, hom, defined = genes[k]
        p = 1 - math.sqrt(no / defined) if defined else None
        exp = defined * p * p if p is not None else None
        oe = hom / exp if exp else None
        summary[k] = (no, het, hom, defined, p, exp, oe)
    return {s: tuple(v) for s, v in burden.items()}, summary


def allele_counts(folder):
    rec, hd = load(folder)
    ros = rosters(hd)
    out = {}
    for row in lof_rows(folder):
        names = ros[row["shard_file"]]
        calls = row["calls"].split("\t")[: len(names)]
        ac = an = nhet = nhom = nnc = 0
        for c in calls:
            g = c.split(":")[0]
            try:
                ints = [int(p) for p in re.split(r"[/|]", g)]
            except ValueError:
                nnc += 1
                continue
            an += len(ints)
            ac += sum(1 for a in ints if a > 0)
            k = call_class(c)
            nhet += k == "het"
            nhom += k == "hom_alt"
        out[row["variant_id"]] = (ac, an, ac / an if an else None, nhet, nhom, nnc)
    return out


def scan_genotypes(folder):
    rec, hd = load(folder)
    ros = rosters(hd)
    out = set()
    for r in rec.itertuples():
        if r.format is None or r.calls is None:
            continue
        names = ros.get(r.shard_file, [])
        keys = r.format.split(":")
        dp_i = keys.index("DP") if "DP" in keys else None
        gq_i = keys.index("GQ") if "GQ" in keys else None
        calls = r.calls.split("\t")
        for k in range(min(len(names), len(calls))):
            sub = calls[k].split(":")
            raw = sub[0]
            try:
                gt = tuple(int(p) for p in re.split(r"[/|]", raw))
            except ValueError:
                gt = None

            def num(i):
                if i is None or i >= len(sub):
                    return None
                try:
                    return int(sub[i])
                except ValueError:
                    return None

            out.add((r.shard_file, r.line_no, k, names[k], raw, gt, "|" in raw, num(dp_i), num(gq_i)))
    return out


def scan_variants(folder):
    rec, _ = load(folder)
    out = {}
    for r in rec.itertuples():
        info = {}
        for e in r.info.split(";"):
            k, _, v = e.partition("=")
            if k not in info:
                info[k] = v if "=" in e else None
        filters = [] if r.filter == "PASS" else (None if r.filter == "." else r.filter.split(";"))
        try:
            qual = None if r.qual == "." else float(r.qual)
        except ValueError:
            qual = None
        c = re.sub("^chr", "", r.chrom)
        out[(r.shard_file, r.line_no)] = (
            c, r.pos, f"{c}:{r.pos}:{r.ref}:{r.alt}", [r.ref] + r.alt.split(","),
            None if r.id == "." else r.id, qual, filters, info,
        )
    return out


def shortest_form(pos, ref, alt):
    if re.fullmatch("[ACGTN]+", ref) and re.fullmatch("[ACGTN]+", alt):
        while len(ref) > 1 and len(alt) > 1 and ref[-1] == alt[-1]:
            ref, alt = ref[:-1], alt[:-1]
        while len(ref) > 1 and len(alt) > 1 and ref[0] == alt[0]:
            pos, ref, alt = pos + 1, ref[1:], alt[1:]
    return pos, ref, alt


def _indexes(call):
    try:
        return [int(a) for a in re.split(r"[/|]", call.split(":")[0])]
    except ValueError:
        return None


def split_alleles(folder):
    rec, hd = load(folder)
    ros, names = rosters(hd), field_names(hd)
    out = {}
    for r in used_lines(rec).itertuples():
        gts = [_indexes(c) for c in r.calls.split("\t")[: len(ros.get(r.shard_file, []))]]
        gts = [g for g in gts if g is not None]
        m = re.search(r"(?:^|;)vep=([^;]*)", r.info)
        recs = [x.split("|") for x in REPAIR.sub(";", m.group(1)).split(",")] if m else []
        if any(len(x) != 45 for x in recs):
            recs = []
        recs = [dict(zip(names[r.shard_file], x)) for x in recs]
        for k, alt in enumerate(r.alt.split(","), 1):
            genes = {
                d["symbol"] for d in recs
                if d["feature_type"] == "Transcript" and d["canonical"] == "YES" and d["allele_num"] == str(k) and d["lof"] == "HC" and d["lof_flags"] == ""
            }
            out[(r.variant_id, k)] = (
                r.variant_id.split(":")[0], *shortest_form(r.pos, r.ref, alt),
                sum(g.count(k) for g in gts), sum(map(len, gts)), sum(set(g) == {k} for g in gts), sorted(genes),
            )
    return out


def autosomal_calls(folder):
    """(ref, alt, {sample: allele indexes or None}) of used PASS lines with one alternate allele, and all autosomal samples."""
    rec, hd = load(folder)
    ros = rosters(hd)
    chroms = {str(c) for c in range(1, 23)}
    people = {s for c, names in _chrom_rosters(ros).items() if c in chroms for s in names}
    lines = []
    for r in used_lines(rec).itertuples():
        if r.variant_id.split(":")[0] in chroms and r.filter == "PASS" and "," not in r.alt:
            lines.append((r.ref, r.alt, dict(zip(ros[r.shard_file], map(_indexes, r.calls.split("\t"))))))
    return lines, people


def carried_outliers(folder):
    from statistics import median

    lines, people = autosomal_calls(folder)
    n = {s: defaultdict(int) for s in people}
    for ref, alt, calls in lines:
        ref, alt = ref.upper(), alt.upper()
        total = sum(a > 0 for g in calls.values() if g for a in g)
        exchange = len(ref) == len(alt) == 1 and ref != alt and {ref, alt} <= set("ACGT")
        for s, g in calls.items():
            if g and max(g) > 0:
                het = min(g) != max(g)
                for name, hit in {
                    "n_het": het, "n_hom_alt": not het, "n_singletons": het and total == 1,
                    "ti": exchange and {ref, alt} in ({"A", "G"}, {"C", "T"}), "tv": exchange and {ref, alt} not in ({"A", "G"}, {"C", "T"}),
                    "ins": len(alt) > len(ref), "del": len(alt) < len(ref),
                }.items():
                    n[s][name] += hit
    ratio = lambda c, a, b: c[a] / c[b] if c[b] else None
    measured = {
        s: {"n_het": c["n_het"], "n_hom_alt": c["n_hom_alt"], "n_singletons": c["n_singletons"],
            "het_hom": ratio(c, "n_het", "n_hom_alt"), "ti_tv": ratio(c, "ti", "tv"), "ins_del": ratio(c, "ins", "del")}
        for s, c in n.items()
    }
    far = defaultdict(list)
    for m in sorted(next(iter(measured.values()))):
        values = [v[m] for v in measured.values() if v[m] is not None]
        if not values:
            continue
        middle = median(values)
        spread = median(abs(v - middle) for v in values)
        for s, v in measured.items():
            if spread and v[m] is not None and abs(v[m] - middle) > 4 * spread + 1e-9:
                far[s].append(m)
    return {s: (*v.values(), far[s]) for s, v in measured.items()}


def kinship(folder, min_phi=0.0884):
    """({(sample_a, sample_b): (n_sites, phi)} of related people, {sample: called sites}) over common autosomal sites."""
    import numpy as np

    lines, people = autosomal_calls(folder)
    people, rows = sorted(people), []
    for _, _, calls in lines:
        g = [sum(a > 0 for a in calls[s]) if calls.get(s) and len(calls[s]) == 2 else -1 for s in people]
        alternate, alleles = sum(x for x in g if x > 0), 2 * sum(x >= 0 for x in g)
        if alleles and alleles <= 100 * alternate <= 99 * alleles:
            rows.append(g)
    g = np.array(rows).reshape(-1, len(people))
    found = {}
    for i, a in enumerate(people):
        for j in range(i + 1, len(people)):
            x, y = g[:, i], g[:, j]
            both = (x >= 0) & (y >= 0)
            least = min((x[both] == 1).sum(), (y[both] == 1).sum())
            if least:
                phi = 0.5 - int(((x - y)[both] ** 2).sum()) / (4 * int(least))
                if phi >= min_phi:
                    found[(a, people[j])] = (int(both.sum()), phi)
    return found, {s: int((g[:, i] >= 0).sum()) for i, s in enumerate(people)}


def regression(x, y):
    """(n, carriers, mean of carriers, mean of others, slope, standard error, t) by the textbook formulas."""
    import math

    n, mean = len(x), lambda v: math.fsum(v) / len(v) if v else None
    head = (n, sum(a > 0 for a in x), mean([b for a, b in zip(x, y) if a > 0]), mean([b for a, b in zip(x, y) if a == 0]))
    if n < 3 or len(set(x)) == 1:
        return (*head, None, None, None)
    mx, my = mean(x), mean(y)
    var = math.fsum((a - mx) ** 2 for a in x)
    beta = math.fsum((a - mx) * (b - my) for a, b in zip(x, y)) / var
    se = math.sqrt(math.fsum((b - my - beta * (a - mx)) ** 2 for a, b in zip(x, y)) / (n - 2) / var)
    return (*head, beta, se, beta / se if se else None)


def biallelic(folder):
    """Per (chrom, gene): defined, homozygous, compound, phase unknown, p, expected, ratio; and the people with both copies hit."""
    import math
    from itertools import combinations

    _, hd = load(folder, "phased")
    ros = rosters(hd)
    croster, genes = _chrom_rosters(ros), defaultdict(list)
    for row in lof_rows(folder, "phased"):
        genes[(row["chrom"], row["gene_symbol"])].append(row)
    out, both = {}, set()
    for (chrom, gene), rows in genes.items():
        n = defaultdict(int)
        for s in croster[chrom]:
            cells = []
            for row in rows:
                names = ros[row["shard_file"]]
                call = row["calls"].split("\t")[names.index(s)] if s in names else "."
                keys = row["format"].split(":")
                parts = call.split(":")
                ps = parts[keys.index("PS")] if "PS" in keys and keys.index("PS") < len(parts) else "."
                site = row["hgvsc"].split(":", 1)[1] if ":" in row["hgvsc"] else row["variant_id"]
                cells.append((call_class(call), parts[0], ps, site))
            het = [c for c in cells if c[0] == "het"]
            known, trans = set(), False
            for (_, g, p, a), (_, h, q, b) in combinations(het, 2):
                if a != b and "|" in g and "|" in h and p == q:
                    known.add(frozenset((a, b)))
                    (gl, gr), (hl, hr) = ([x != "0" for x in t.split("|")] for t in (g, h))
                    trans |= (gl and hr) or (gr and hl)
            sites = len({c[3] for c in het})
            classes = {c[0] for c in cells}
            n["defined"] += classes != {"no_call"}
            n["none"] += classes != {"no_call"} and not classes & {"het", "hom_alt"}
            compound = trans or any("0" not in re.split("[/|]", c[1]) for c in het)
            name = "hom" if "hom_alt" in classes else "compound" if compound else "unknown" if len(known) < sites * (sites - 1) // 2 else "rest"
            n[name] += 1
            if name in ("hom", "compound"):
                both.add((chrom, gene, s))
        p = 1 - math.sqrt(n["none"] / n["defined"]) if n["defined"] else None
        expected = n["defined"] * p * p if p is not None else None
        out[(chrom, gene)] = (n["defined"], n["hom"], n["compound"], n["unknown"], p, expected, (n["hom"] + n["compound"]) / expected if expected else None)
    return out, both
