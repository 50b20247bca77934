"""Plain-Python derivations of the quiz wide tables and reports."""

import collections
from decimal import ROUND_HALF_UP, Decimal


def index(rows, *keys):
    out = collections.defaultdict(list)
    for r in rows:
        if all(r[k] is not None for k in keys):
            out[tuple(r[k] for k in keys)].append(r)
    return out


def inner(left, right_index, keys_left):
    for a in left:
        k = tuple(a[c] for c in keys_left)
        if any(v is None for v in k):
            continue
        for b in right_index.get(k, []):
            yield a, b


def chapter_wide(chapter, chapter_list, point, point_question):
    lists = index(chapter_list, "chapterlistid", "dt", "dn")
    points = index(point, "chapterid", "dt", "dn")
    pqs = index(point_question, "pointid", "dt", "dn")
    out = []
    for c, cl in inner(chapter, lists, ["chapterlistid", "dt", "dn"]):
        for _, p in inner([c], points, ["chapterid", "dt", "dn"]):
            for _, q in inner([dict(p)], pqs, ["pointid", "dt", "dn"]):
                out.append(dict(
                    chapterid=c["chapterid"], chapterlistid=c["chapterlistid"], chaptername=c["chaptername"],
                    sequence=c["sequence"], showstatus=c["showstatus"], status=c["showstatus"],
                    chapter_creator=c["creator"], chapter_createtime=c["createtime"], chapter_courseid=c["courseid"],
                    chapternum=c["chapternum"], chapterallnum=cl["chapterallnum"], outchapterid=c["outchapterid"],
                    chapterlistname=cl["chapterlistname"], pointid=q["pointid"], questionid=q["questionid"],
                    questype=q["questype"], pointname=p["pointname"], pointyear=p["pointyear"],
                    chapter=p["chapter"], excisenum=p["excisenum"], pointlistid=p["pointlistid"],
                    pointdescribe=p["pointdescribe"], pointlevel=p["pointlevel"], typelist=p["typelist"],
                    point_score=p["score"], thought=p["thought"], remid=p["remid"],
                    pointnamelist=p["pointnamelist"], typelistids=p["typelistids"], pointlist=p["pointlist"],
                    dt=c["dt"], dn=c["dn"]))
    return out


def course_wide(site_course, course, subject):
    courses = index(course, "courseid", "dt", "dn")
    subjects = index(subject, "courseid", "dt", "dn")
    out = []
    for s, c in inner(site_course, courses, ["courseid", "dt", "dn"]):
        for _, e in inner([s], subjects, ["courseid", "dt", "dn"]):
            out.append(dict(
                sitecourseid=s["sitecourseid"], siteid=s["siteid"], courseid=s["courseid"],
                sitecoursename=s["sitecoursename"], coursechapter=s["coursechapter"], sequence=s["sequence"],
                status=s["status"], sitecourse_creator=s["creator"], sitecourse_createtime=s["createtime"],
                helppaperstatus=s["helppaperstatus"], servertype=s["servertype"], boardid=s["boardid"],
                showstatus=s["showstatus"], majorid=c["majorid"], coursename=c["coursename"], isadvc=c["isadvc"],
                chapterlistid=c["chapterlistid"], pointlistid=c["pointlistid"], courseeduid=e["courseeduid"],
                edusubjectid=e["edusubjectid"], dt=s["dt"], dn=s["dn"]))
    return out


def major_wide(major, website, business):
    sites = index(website, "siteid", "dt", "dn")
    lines = index(business, "businessid", "dt", "dn")
    out = []
    for m, w in inner(major, sites, ["siteid", "dt", "dn"]):
        for _, b in inner([m], lines, ["businessid", "dt", "dn"]):
            out.append(dict(
                majorid=m["majorid"], businessid=m["businessid"], siteid=m["siteid"], majorname=m["majorname"],
                shortname=m["shortname"], status=m["status"], sequence=m["sequence"], major_creator=m["creator"],
                major_createtime=m["createtime"], businessname=b["businessname"], sitename=w["sitename"],
                domain=w["domain"], multicastserver=w["multicastserver"], templateserver=w["templateserver"],
                multicastgateway=w["multicastgateway"], multicastport=w["multicastport"], dt=m["dt"], dn=m["dn"]))
    return out


def paper_wide(view, center_paper, center, paper):
    cps = index(center_paper, "paperviewid", "dt", "dn")
    centers = index(center, "centerid", "dt", "dn")
    papers = index(paper, "paperid", "dt", "dn")
    out = []
    for v in view:
        k = (v["paperviewid"], v["dt"], v["dn"])
        for cp in (cps.get(k, []) if None not in k else []) or [None]:
            ck = (cp and cp["centerid"], v["dt"], v["dn"])
            for c in (centers.get(ck, []) if cp and None not in ck else []) or [None]:
                for _, p in inner([v], papers, ["paperid", "dt", "dn"]):
                    row = {k2: v[k2] for k2 in (
                        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl",
                        "iscontest", "contesttime", "conteststarttime", "contestendtime", "contesttimelimit",
                        "dayiid", "status")}
                    row.update(paper_view_creator=v["creator"], paper_view_createtime=v["createtime"])
                    row.update({k2: v[k2] for k2 in ("paperviewcatid", "modifystatus", "description", "paperuse",
                                                     "paperdifficult", "testreport", "paperuseshow")})
                    row.update(centerid=cp and cp["centerid"], sequence=cp and cp["sequence"])
                    row.update({k2: c and c[k2] for k2 in ("centername", "centeryear", "centertype",
                                                            "provideuser", "centerviewtype", "stage")})
                    row.update({k2: p[k2] for k2 in ("papercatid", "courseid", "paperyear", "suitnum", "papername",
                                                     "totalscore", "chapterid", "chapterlistid")})
                    row.update(dt=v["dt"], dn=v["dn"])
                    out.append(row)
    return out


def question_wide(question, qtype):
    types = index(qtype, "questypeid", "dt", "dn")
    out = []
    for q, t in inner(question, types, ["questypeid", "dt", "dn"]):
        row = dict(q)
        row.update({k: t[k] for k in ("viewtypename", "papertypename", "remark", "splitscoretype", "description")})
        out.append(row)
    return out


def answer_rows(answers, course, chapter, major, paper, question):
    """Every answer combined with every match of the five wide tables."""
    ix = [(index(course, "sitecourseid", "dt", "dn"), "sitecourseid", course),
          (index(chapter, "chapterid", "dt", "dn"), "chapterid", chapter),
          (index(major, "majorid", "dt", "dn"), "majorid", major),
          (index(paper, "paperviewid", "dt", "dn"), "paperviewid", paper),
          (index(question, "questionid", "dt", "dn"), "questionid", question)]
    out = []
    for a in answers:
        matches = []
        for idx, key, _ in ix:
            k = (a[key], a["dt"], a["dn"])
            matches.append(idx.get(k, []) if None not in k else [])
        if not all(matches):
            continue
        for co in matches[0]:
            for ch in matches[1]:
                for mj in matches[2]:
                    for pa in matches[3]:
                        for _ in matches[4]:
                            out.append(dict(userid=a["userid"], paperviewid=a["paperviewid"],
                                            paperviewname=pa["paperviewname"], papername=pa["papername"],
                                            chaptername=ch["chaptername"], pointname=ch["pointname"],
                                            sitecoursename=co["sitecoursename"], coursename=co["coursename"],
                                            majorname=mj["majorname"], shortname=mj["shortname"],
                                            score=a["score"], spendtime=a["spendtime"], questionid=a["questionid"],
                                            user_question_answer=a["question_answer"], dt=a["dt"], dn=a["dn"]))
    return out


def half_up(value, places):
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def reports(rows):
    """The seven quiz reports over answer rows."""
    by_paper = collections.defaultdict(list)
    for r in rows:
        by_paper[(r["paperviewid"], r["paperviewname"], r["dt"], r["dn"])].append(r)
    avg, ext, passes = [], [], []
    for (pv, name, dt, dn), rs in by_paper.items():
        scores = [r["score"] for r in rs if r["score"] is not None]
        avg.append((pv, name, half_up(sum(scores) / len(scores), 1) if scores else None,
                    half_up(Decimal(sum(r["spendtime"] for r in rs)) / len(rs), 1), dt, dn))
        ext.append((pv, name, max(scores) if scores else None, min(scores) if scores else None, dt, dn))
        fail = sum(1 for s in scores if 0 <= s <= 60)
        ok = sum(1 for s in scores if s > 60)
        if fail and ok:
            passes.append((pv, name, fail, ok, half_up(Decimal(ok) / (ok + fail), 2), dt, dn))

    def band(s):
        if s is None:
            return None
        for i, (lo, hi) in enumerate([(0, 20), (20, 40), (40, 60), (60, 80), (80, 100)]):
            if (s >= lo if i == 0 else s > lo) and s <= hi:
                return f"{lo}-{hi}"
        return None

    seg = collections.defaultdict(list)
    for r in rows:
        seg[(r["paperviewid"], r["paperviewname"], band(r["score"]), r["dt"], r["dn"])].append(r["userid"])
    segments = [(pv, name, b, ",".join(map(str, sorted(us))), dt, dn) for (pv, name, b, dt, dn), us in seg.items()]
    per_q = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        if r["user_question_answer"] in (0, 1):
            per_q[(r["questionid"], r["dt"], r["dn"])][r["user_question_answer"]] += 1
    questions = [(q, e, k, half_up(Decimal(e) / (e + k), 2), dt, dn)
                 for (q, dt, dn), (e, k) in per_q.items() if e and k]

    def ranked(highest):
        groups = collections.defaultdict(set)
        for r in rows:
            groups[(r["dt"], r["paperviewid"])].add(r["score"])
        ranks = {}
        for g, scores in groups.items():
            present = sorted((s for s in scores if s is not None), reverse=highest)
            ordered = present + [None] if (None in scores and highest) else ([None] if None in scores else []) + present
            for i, s in enumerate(ordered):
                ranks[(g, s)] = i + 1
        out = []
        for r in rows:
            rk = ranks[((r["dt"], r["paperviewid"]), r["score"])]
            if rk <= 3:
                out.append((r["userid"], r["paperviewid"], r["paperviewname"], r["chaptername"], r["pointname"],
                            r["sitecoursename"], r["coursename"], r["majorname"], r["shortname"], r["papername"],
                            r["score"], rk, r["dt"], r["dn"]))
        return out

    return {"ads_paper_avgtimeandscore": avg, "ads_paper_maxdetail": ext, "ads_user_paper_detail": passes,
            "ads_paper_scoresegment_user": segments, "ads_user_question_detail": questions,
            "ads_top3_userdetail": ranked(True), "ads_low3_userdetail": ranked(False)}
